"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth).

Labelled pages give the probability p that a token with a given feature key is in the main text.
Words score -log(1 - p), which is positive, and tags score log(p), which is negative. Prose
therefore has a positive net score, while tag-heavy menus do not. The feature key combines the
token's element, whether it is a link or boilerplate, and its page region.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache, partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tierhouse.llm.arrays import Batches, iter_text_blocks
from tierhouse.llm.layout import (
    CORE,
    INSIDE,
    NESTED,
    OUTSIDE,
    REST,
    assign_regions_by_density,
    assign_regions_by_landmark,
)
from tierhouse.llm.markup import TokenContext, Token, render_text, tokenize
from tierhouse.llm.sampling import deterministic_uniform, sample_below

# Maps each feature key to (labelled tokens in the main text, total labelled tokens).
FeatureCounts = Mapping[str, tuple[int, int]]

_MAX_FEATURES = 20_000
# Prior (word, tag) probabilities per region, weighted as _PRIOR_PSEUDOCOUNT tokens.
_REGION_PRIORS = {
    INSIDE: (0.95, 0.95),
    OUTSIDE: (0.002, 0.002),
    CORE: (0.9, 0.8),
    NESTED: (0.02, 0.5),
    REST: (0.01, 0.2),
}
_PRIOR_PSEUDOCOUNT = 5
_MIN_PROBABILITY = 0.001
_BLOCK_BYTES = 1 << 20
_LONG_TEXT_THRESHOLD = 24
# Pages without semantic markup use divs in place of these elements.
_SEMANTIC_TAG_TO_DIV = dict.fromkeys(
    ("article", "aside", "footer", "header", "main", "nav"), "div"
)


def label_by_landmarks(pages: DataFrame, sample_rows: int = 5_000) -> DataFrame:
    """Generate weak labels: ``html``, with its article or main landmark's text as ``main_text``.

    Samples about ``sample_rows`` distinct pages and drops those without such a landmark.
    """
    html_df = pages.selectExpr("string(html) AS text").filter("text IS NOT NULL")
    sample_df = sample_below(
        html_df.withColumn("draw", deterministic_uniform("text")),
        sample_rows / max(1, pages.count()),
    )
    return sample_df.mapInArrow(_label_batches, "html string, main_text string")


def learn_weights(labelled_df: DataFrame) -> FeatureCounts:
    """Count the ``html`` tokens per feature key, both within ``main_text`` and in total.

    ``main_text`` must have one line per block. Rows with a null in either column are dropped, and
    only the 20,000 most frequent feature keys are kept.
    """
    counts_df = (
        labelled_df.selectExpr("html AS text", "main_text")
        .dropna()
        .mapInArrow(_count_features, "kind string, inside long, total long")
        .groupBy("kind")
        .agg(F.sum("inside").alias("inside"), F.sum("total").alias("total"))
        .orderBy(desc("total"), "kind")
        .limit(_MAX_FEATURES)
    )
    return {key: (inside, total) for key, inside, total in counts_df.collect()}


def extract_main_text(pages: DataFrame, evidence: FeatureCounts) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``.

    The text has one line per block of the highest-scoring span, with HTML entities decoded and
    whitespace collapsed. Ads and other boilerplate within the span are removed. Pages are never
    truncated; null pages and pages without words yield an empty string. Ties go to the first
    span. Duplicate rows and null ids or URLs are preserved, extra columns are ignored, and empty
    input returns an empty DataFrame.
    """
    html_df = pages.selectExpr("page_id", "url", "coalesce(string(html), '') AS text")
    return html_df.mapInArrow(
        partial(_extract_batches, dict(evidence)), html_df.schema.toNullable()
    )


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the slice with the maximum sum (Kadane's algorithm). Ties go to the first."""
    best_span = slice(0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for end, score in enumerate(scores, 1):
        total += score
        if total <= 0:
            start, total = end, 0.0
        elif total > best_total:
            best_span, best_total = slice(start, end), total
    return best_span


def _feature_key(tag: str, setting: TokenContext, place: str, long: bool) -> str:
    role = "furniture" if setting.furniture else "link" if setting.link else "plain"
    token_type = f"<{tag}>" if tag else f"{'long' if long else 'short'} {setting.block}"
    return f"{place} {role} {token_type}"


def _token_weight(
    evidence: FeatureCounts, tag: str, setting: TokenContext, place: str, long: bool
) -> float:
    prior = _REGION_PRIORS[place][bool(tag)]
    if not tag and place == REST and setting.block == "h1" and not setting.furniture:
        prior = _REGION_PRIORS[CORE][0]
    inside, total = evidence.get(_feature_key(tag, setting, place, long), (0, 0))
    probability = (inside + _PRIOR_PSEUDOCOUNT * prior) / (total + _PRIOR_PSEUDOCOUNT)
    probability = min(max(probability, _MIN_PROBABILITY), 1 - _MIN_PROBABILITY)
    return math.log(probability) if tag else -math.log(1 - probability)


def _extract_batches(
    evidence: FeatureCounts, batches: Batches
) -> Iterator[pa.RecordBatch]:
    get_weight = lru_cache(_MAX_FEATURES)(partial(_token_weight, evidence))
    for batch in iter_text_blocks(batches, _BLOCK_BYTES):
        texts = []
        for tokens, blocks in map(tokenize, batch["text"].to_pylist()):
            regions = assign_regions_by_landmark(
                tokens, blocks
            ) or assign_regions_by_density(tokens, blocks)
            scores = [
                token.size
                * get_weight(
                    token.tag, token.setting, region, token.size >= _LONG_TEXT_THRESHOLD
                )
                for token, region in zip(tokens, regions)
            ]
            texts.append(render_text(tokens[find_max_subarray(scores)]))
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
        )


def _label_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_blocks(batches, _BLOCK_BYTES):
        texts = []
        for tokens, blocks in map(tokenize, batch["text"].to_pylist()):
            token_regions = zip(
                tokens, assign_regions_by_landmark(tokens, blocks) or ()
            )
            texts.append(
                render_text(
                    [token for token, region in token_regions if region == INSIDE]
                )
            )
        labelled = pa.record_batch({"html": batch["text"], "main_text": texts})
        yield labelled.filter([bool(text) for text in texts])


def _find_labelled_span(tokens: list[Token], main_text: str) -> range:
    """Return the token range from the first to the last block matching a line of ``main_text``.

    The range includes the enclosing tags of those blocks.
    """
    lines = set(main_text.split("\n")) - {""}
    boundaries = []
    for _, group in groupby(range(len(tokens)), lambda i: tokens[i].text == "\n"):
        indices = list(group)
        if render_text(tokens[indices[0] : indices[-1] + 1]) in lines:
            boundaries += [indices[0] - 1, indices[-1] + 2]
    return range(boundaries[0], boundaries[-1]) if boundaries else range(0)


def _feature_key_variants(
    tag: str, setting: TokenContext, place: str, long: bool
) -> set[str]:
    """Return a token's feature keys with and without semantic tags and attribute hints."""
    plain_context = TokenContext(
        _SEMANTIC_TAG_TO_DIV.get(setting.block, setting.block), link=setting.link
    )
    return {
        _feature_key(tag, setting, place, long),
        _feature_key(_SEMANTIC_TAG_TO_DIV.get(tag, tag), plain_context, place, long),
    }


def _count_features(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield partial token counts per feature key.

    Tokens are counted under both landmark and density regions, so that the weights generalise to
    pages without landmarks.
    """
    for batch in iter_text_blocks(batches, _BLOCK_BYTES):
        token_counts, inside_counts, total_counts = Counter(), Counter(), Counter()
        for page, main_text in zip(
            batch["text"].to_pylist(), batch["main_text"].to_pylist()
        ):
            tokens, blocks = tokenize(page)
            main_span = _find_labelled_span(tokens, main_text)
            landmark_regions = assign_regions_by_landmark(tokens, blocks) or ()
            for regions in (
                landmark_regions,
                assign_regions_by_density(tokens, blocks),
            ):
                for i, ((tag, _, size, context, _), region) in enumerate(
                    zip(tokens, regions)
                ):
                    token_counts[
                        i in main_span,
                        tag,
                        context,
                        region,
                        size >= _LONG_TEXT_THRESHOLD,
                    ] += size
        for (in_main_span, *features), size in token_counts.items():
            for key in _feature_key_variants(*features):
                total_counts[key] += size
                inside_counts[key] += size * in_main_span
        if total_counts:
            counts = {
                "inside": [inside_counts[key] for key in total_counts],
                "total": list(total_counts.values()),
            }
            yield pa.record_batch({"kind": list(total_counts)} | counts)
