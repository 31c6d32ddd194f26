"""Parsing of delimited text in landing files.

Spark's CSV reader accepts only one null token, treats a backslash as an escape and silently repairs
malformed quotes. A load must quarantine malformed lines instead, so lines are split with built-in
regex functions. All quantifiers are possessive to avoid backtracking and recursion on long fields.
"""

from __future__ import annotations

from dataclasses import dataclass

from tierhouse.functions.sql import Sql, comma_separated, literal


@dataclass(frozen=True)
class FileFormat:
    """A delimited file format with ``header_lines`` header lines, then one record per line.

    The first header line holds the field names. With ``trim``, whitespace around a field is
    stripped. A field that starts with ``quote`` extends to its closing quote, and a doubled quote
    inside it is an escaped quote; an empty ``quote`` disables quoting. The ``null_tokens`` parse
    as null, quoted or not, and with ``empty_is_null`` so does an unquoted empty field.
    """

    delimiter: str = ","
    quote: str = '"'
    blanks: str = " \t\r"
    null_tokens: tuple[str, ...] = ("NULL", "null")
    header_lines: int = 1
    trim: bool = True
    empty_is_null: bool = True

    def __post_init__(self) -> None:
        special_chars = (
            (self.delimiter, self.quote) if self.quote else (self.delimiter,)
        )
        if any(len(char) != 1 or char.isalnum() for char in special_chars):
            raise ValueError(
                "delimiter and quote must each be one character, no letter or digit"
            )
        if (
            not self.blanks
            or self.delimiter == self.quote
            or set(special_chars) & set(self.blanks)
        ):
            raise ValueError(
                "delimiter, quote and blanks must be given and differ from each other"
            )
        if self.header_lines < 0:
            raise ValueError("the number of header lines cannot be negative")

    def has_content(self, line: Sql) -> Sql:
        """Check whether ``line`` contains any character other than ``blanks``."""
        return f"btrim({line}, {literal(self.blanks)}) != ''"

    def tokens(self, line: Sql) -> Sql:
        """Split ``line`` into tokens, trimming if enabled and keeping quotes; see :meth:`value`."""
        delimiter, quote, whitespace = map(
            _escape_for_regex, (self.delimiter, self.quote, self.blanks)
        )
        padding = f"[{whitespace}]*+" if self.trim else ""
        token_pattern = (
            f"(?:{padding}[^{delimiter}{whitespace}]++)*+"
            if self.trim
            else f"[^{delimiter}]*+"
        )
        if quote:
            quoted_pattern = f"{quote}(?:[^{quote}]++|{quote}{quote})*+{quote}(?={padding}{delimiter})"
            token_pattern = f"{quoted_pattern}|{quote}|{token_pattern}"
        field_pattern = f"{padding}({token_pattern})[^{delimiter}]*+{delimiter}"
        special_chars = self.quote + (self.blanks if self.trim else "")
        special_char_checks = [
            f"contains({line}, {literal(char)})" for char in special_chars
        ]
        split_pattern = literal("\\" + self.delimiter)
        return f"""
            CASE WHEN {" OR ".join(special_char_checks) or "false"}
                THEN regexp_extract_all({line} || {literal(self.delimiter)}, {literal(field_pattern)}, 1)
                ELSE split({line}, {split_pattern})
            END"""

    def is_broken(self, tokens: Sql) -> Sql:
        """Check for an unclosed quote or text after a closing quote; both tokenize to a lone quote."""
        return (
            f"array_contains({tokens}, {literal(self.quote)})"
            if self.quote
            else "false"
        )

    def value(self, token: Sql) -> Sql:
        """Parse a token from a well-formed line into its unquoted string value, or null."""
        quote = self.quote
        null_tokens = [
            *self.null_tokens,
            *(quote + null_token + quote for null_token in self.null_tokens),
        ]
        null_tokens += [""] if self.empty_is_null else []
        is_quoted = f"startswith({token}, {literal(quote)})" if quote else "false"
        unquoted = f"substr({token}, 2, length({token}) - 2)"
        return f"""
            CASE
                WHEN {token} IN ({comma_separated(map(literal, null_tokens)) or "NULL"}) THEN NULL
                WHEN {is_quoted} THEN replace({unquoted}, {literal(quote * 2)}, {literal(quote)})
                ELSE {token}
            END"""

    def reads_like(self, other: FileFormat, line: Sql) -> Sql:
        """Check that ``line`` contains nothing the two formats parse differently, ignoring headers."""
        if self.delimiter != other.delimiter:
            return "false"
        ambiguous_tokens = set(self.null_tokens) ^ set(other.null_tokens)
        if self.quote != other.quote:
            ambiguous_tokens |= set(self.quote + other.quote)
        if (self.trim, self.blanks) != (other.trim, other.blanks):
            ambiguous_tokens |= set(self.blanks + other.blanks)
        mismatch_checks = [
            f"contains({line}, {literal(token)})" for token in sorted(ambiguous_tokens)
        ]
        if self.empty_is_null != other.empty_is_null:
            delimiter, whitespace = map(
                _escape_for_regex, (self.delimiter, self.blanks)
            )
            delimiter_sql = literal(self.delimiter)
            empty_field = literal(f"{delimiter}[{whitespace}]*+{delimiter}")
            mismatch_checks.append(
                f"rlike({delimiter_sql} || {line} || {delimiter_sql}, {empty_field})"
            )
        return f"NOT ({' OR '.join(mismatch_checks) or 'false'})"


def _escape_for_regex(characters: str) -> str:
    return "".join(f"\\x{{{ord(character):x}}}" for character in characters)


CSV = FileFormat()
