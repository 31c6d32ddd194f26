"""Finding credentials, and telling live ones from examples by how many owners hold them.

A key that is pasted from a manual turns up under many owners; a real one belongs to one. Only
built-in functions are used, and a candidate is hashed before it is shuffled or stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tierhouse.functions.sql import literal, quoted
from tierhouse.llm.scratch import ScratchSpace, materialize_shared
from tierhouse.operators.skew import join_lookup


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose only group is the secret and ends the match.

    Matches with a secret of fewer than ``shortest`` characters are dropped. Those of a ``certain``
    kind are always reported; the others only if they look live and have one owner.
    """

    name: str
    pattern: str
    certain: bool
    shortest: int = 1


# The published prefixes of some vendors' tokens.
_VENDOR_PREFIXES = "gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_|hf_"
_BASE64 = "[A-Za-z0-9+/_-]"
_MIXED_CHARACTER_LOOKAHEADS = "".join(
    f"(?={_BASE64}*?{needed})" for needed in ("[0-9]", "[a-z]", "[A-Z]")
)

SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        certain=True,
        shortest=6,
    ),
    SecretRule("access", "(AKIA[A-Z0-9]{16,})", certain=True),
    SecretRule("hex", "([0-9a-f]{24,})", certain=True),
    SecretRule("url", r"://[^\s/:@]++:([^\s/@]++)(?=@)", certain=False, shortest=6),
    SecretRule(
        "opaque",
        rf"(?<![A-Za-z0-9+/_.-])((?:{_VENDOR_PREFIXES})[\w-]{{16,}}|(?={_BASE64}{{32}}){_MIXED_CHARACTER_LOOKAHEADS}{_BASE64}+)",
        certain=False,
    ),
)

# What people write where a credential belongs.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|password|your|xxxx|123456|[$<{]"
)
_MIN_DISTINCT_CHARACTERS = 5


@dataclass(frozen=True)
class OwnershipConfig:
    """The columns that name a row's ``repository`` and ``owner``, and how widely examples spread.

    A secret is an example once it has ``example_owners`` owners and ``example_repositories``
    repositories. Null counts as one more owner, or one more repository of its owner.
    """

    repository: str = "doc_id"
    owner: str = "source"
    example_owners: int = 3
    example_repositories: int = 5


def find_secrets(
    documents: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """One row for each secret in a ``text``, leftmost and without overlaps within its kind.

    It has ``doc_id``, ``kind``, ``start`` and ``end`` in code points, the secret's ``digest``, its
    ``n_repositories`` and ``n_owners`` in the whole corpus, and a ``verdict``: ``example`` if it
    is widely copied, else ``placeholder`` if it doesn't look live, else ``live`` if it has one
    owner, else ``shared``. ``match_start`` is where its whole match begins, such as the name that
    it is assigned to. ``row_key`` tells apart rows that share an id or have none.

    Texts of any length are read whole and a null text has no secrets. Repeated rows count once,
    further columns are ignored, and no rows give no rows.
    """
    with ScratchSpace(documents.sparkSession, "candidates") as scratch:
        candidates = scratch.table(_find_candidates(documents, ownership))
        holders = scratch.table(
            candidates.select("digest", "owner", "repository")
            .distinct()
            .groupBy("digest", "owner")
            .count()
            .groupBy("digest")
            .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
        )
        verdict = f"""
            CASE WHEN n_owners >= {ownership.example_owners}
                  AND n_repositories >= {ownership.example_repositories} THEN 'example'
                 WHEN NOT looks_live THEN 'placeholder'
                 WHEN n_owners = 1 THEN 'live' ELSE 'shared' END
        """
        judged = (
            join_lookup(candidates, holders, ["digest"], "inner")
            .withColumn("verdict", expr(verdict))
            .filter("certain OR verdict = 'live'")
        )
        return materialize_shared(judged.drop("looks_live"), "secrets")


def secrets_by_document(
    documents: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """For each row: ``doc_id`` and its ``secrets``, by start and then in the order of the kinds."""
    return _with_secrets(documents, ownership).select("doc_id", "secrets")


def redact_secrets(
    documents: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    mask: str = "[REDACTED]",
) -> DataFrame:
    """All rows and columns, with ``mask`` for each secret in ``text`` that is no example.

    Secrets that overlap get one mask. A text without any, or a null one, stays as it is.
    """
    rows = _with_secrets(documents, ownership, struct("*").alias("row"))
    # Byte offsets reach into a text at once, where code points would be counted from its start.
    pieces = f"""
        transform(masks, (m, i) -> string(substring(
            bytes, m.reached + 1, greatest(0, m.byte_start - m.reached)
        )) || if(i = 0 OR m.byte_start >= m.reached, {literal(mask)}, ''))
    """
    rest = "string(substring(bytes, array_max(masks.byte_end) + 1))"
    redacted = f"transform(array(binary(row.text)), bytes -> array_join({pieces}, '') || {rest})[0]"
    text = f"if(size(masks) > 0, {redacted}, row.text) AS text"
    columns = (
        text if name == "text" else f"row.{quoted(name)}" for name in documents.columns
    )
    return rows.selectExpr(*columns)


def _row_key(ownership: OwnershipConfig) -> Column:
    # A hash skips nulls, so that each column has to say whether it is one.
    columns = [
        col(quoted(name)) for name in ("text", ownership.owner, ownership.repository)
    ]
    return xxhash64(*columns, *(column.isNull() for column in columns)).alias("row_key")


def _build_matches_sql(number: int, kind: SecretRule) -> str:
    """Each match with its distance from the one before. Clean texts are searched only once."""
    pattern = literal(kind.pattern)
    parts = f"""CAST(arrays_zip(
        split(text, {pattern}),
        regexp_extract_all(text, {pattern}, 0),
        regexp_extract_all(text, {pattern}, 1)
    ) AS ARRAY<STRUCT<gap: STRING, whole: STRING, secret: STRING>>)"""
    match = f"""named_struct(
        'kind_no', {number}, 'kind', {literal(kind.name)}, 'certain', {kind.certain},
        'match_no', i, 'secret', part.secret, 'passes', length(part.secret) >= {kind.shortest},
        'match_length', length(part.whole), 'step', length(part.gap) + length(part.whole),
        'byte_step', octet_length(part.gap) + octet_length(part.whole)
    )"""
    return (
        f"transform(if(text RLIKE {pattern}, {parts}, array()), (part, i) -> {match})"
    )


def _find_candidates(documents: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    rows = documents.select(
        "doc_id",
        col("text").cast("string"),
        _row_key(ownership),
        col(quoted(ownership.owner)).alias("owner"),
        col(quoted(ownership.repository)).alias("repository"),
    )
    matches = ", ".join(
        _build_matches_sql(number, kind) for number, kind in enumerate(SECRET_RULES)
    )
    varied = size(array_distinct(split("secret", ""))) >= _MIN_DISTINCT_CHARACTERS
    described = {
        "digest": sha2("secret", 256),
        "length": length("secret"),
        "byte_length": octet_length("secret"),
        "looks_live": ~col("secret").rlike(_PLACEHOLDER_PATTERN) & varied,
    }
    so_far = Window.partitionBy("doc_id", "row_key", "kind_no").orderBy("match_no")
    return (
        rows.selectExpr(
            "doc_id", "row_key", "owner", "repository", f"inline(concat({matches}))"
        )
        .filter("secret IS NOT NULL")
        .withColumns(described)
        .drop("secret")
        .distinct()
        .withColumn("end", F.sum("step").over(so_far).cast("int"))
        .withColumn("byte_end", F.sum("byte_step").over(so_far).cast("int"))
        .filter("passes")
        .withColumn("start", expr("end - length"))
        .withColumn("match_start", expr("end - match_length"))
        .withColumn("byte_start", expr("byte_end - byte_length"))
        .drop(
            "match_no",
            "passes",
            "step",
            "byte_step",
            "length",
            "match_length",
            "byte_length",
        )
    )


def _with_secrets(
    documents: DataFrame, ownership: OwnershipConfig, *more: Column
) -> DataFrame:
    """``secrets``, and ``masks``: the bytes to hide, each with how far the ones before reached."""
    key = ["doc_id", "row_key"]
    hidden = col("verdict") != "example"
    earlier = (
        Window.partitionBy(*key)
        .orderBy("start", "kind_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reached = coalesce(F.max(when(hidden, col("byte_end"))).over(earlier), lit(0))
    secret = struct(
        "start", "kind_no", "kind", "end", "certain", "verdict", "match_start"
    )
    mask = when(hidden, struct("byte_start", "kind_no", "byte_end", "reached"))
    gathered = (
        find_secrets(documents, ownership)
        .withColumn("reached", reached)
        .groupBy(*key)
        .agg(
            sort_array(collect_list(secret)).alias("secrets"),
            sort_array(collect_list(mask)).alias("masks"),
        )
    )
    rows = documents.select("doc_id", _row_key(ownership), *more)
    joined = join_lookup(
        rows, materialize_shared(gathered, "secrets"), key, null_safe=True
    )
    return joined.withColumn("secrets", expr("coalesce(secrets, array())"))
