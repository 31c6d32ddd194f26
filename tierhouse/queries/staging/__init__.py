"""Jobs that load delivered files into staging."""
