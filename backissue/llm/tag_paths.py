"""Extract the main text of web pages using tag-path ratios.

An article's blocks share a few tag paths with a lot of text and punctuation per block, while
menus and teasers spread little text over many blocks (Wu, Li, Hu and Wu, "Web news extraction via
path ratios", 2013). All statistics are computed per page, so no shuffle is needed.
"""

import math
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from backissue.llm.html_blocks import TextBlock, TagPath, extract_text_blocks

_PUNCTUATION_PATTERN = re.compile("[.,;:!?…。，、；：！？،؟।]")

# Gaussian weights by block offset, and the damping factors applied across sections.
_SMOOTHING_KERNEL = {offset: math.exp(-(offset**2) / 2) for offset in range(-2, 3)}
_NESTED_SECTION, _OTHER_SECTION = 0.6, 0.05

# Score multiplier for paths outside the main content, if the page marks it.
_OUTSIDE_MAIN_WEIGHT = 0.05
_MAX_LINK_DENSITY = 0.7


def extract_main_text(html: Column | str, threshold: float = 0.2) -> Column:
    """Return the page's content blocks in order, joined by single spaces.

    A path counts as content if its smoothed score is at least ``threshold`` times the top score,
    so tied paths are treated alike. Link lists and paths marked as navigation, adverts, forms or
    comments are not scored. Malformed markup is parsed on a best-effort basis. A null or empty
    page, or one without content, yields an empty string.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = (
            _select_content(extract_text_blocks(page.as_py() or ""), threshold)
            for page in pages
        )
        return pa.array(texts, pa.string(), size=len(pages))

    return extract(html)


def _select_content(blocks: list[TextBlock], threshold: float) -> str:
    scores = _smooth_scores(blocks, _score_paths(blocks))
    min_score = threshold * max(scores.values(), default=0.0)
    content_paths = {path for path, score in scores.items() if score >= min_score}
    return " ".join(block.text for block in blocks if block.path in content_paths)


def _score_paths(blocks: list[TextBlock]) -> dict[TagPath, float]:
    """Score paths by the geometric mean of total and per-block text length and punctuation."""
    blocks_by_path = defaultdict(list)
    for block in blocks:
        if not block.path.in_furniture:
            blocks_by_path[block.path].append(block)
    has_main = any(path.in_main for path in blocks_by_path)

    scores = {}
    for path, path_blocks in blocks_by_path.items():
        text_length = sum(len(block.text) for block in path_blocks)
        link_length = sum(block.n_linked for block in path_blocks)
        if link_length <= _MAX_LINK_DENSITY * text_length or path.tag == "h1":
            plain_length = text_length - link_length
            n_punct = 1 + sum(
                len(_PUNCTUATION_PATTERN.findall(block.text)) for block in path_blocks
            )
            score = (
                plain_length
                * (plain_length / len(path_blocks))
                * n_punct
                * (n_punct / len(path_blocks))
            ) ** 0.25
            scores[path] = score * (
                _OUTSIDE_MAIN_WEIGHT if has_main and not path.in_main else 1.0
            )
    return scores


def _smooth_scores(
    blocks: list[TextBlock], raw_scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Return each path's highest weighted mean score over a block and its neighbours.

    This boosts headings and short lists that appear between an article's paragraphs.
    """
    paths = [block.path for block in blocks if block.path in raw_scores]
    scores = dict.fromkeys(raw_scores, 0.0)
    for index, path in enumerate(paths):
        weighted_sum = total_weight = 0.0
        for offset, weight in _SMOOTHING_KERNEL.items():
            if 0 <= index + offset < len(paths):
                neighbour = paths[index + offset]
                weight *= _proximity_weight(path, neighbour)
                weighted_sum += weight * raw_scores[neighbour]
                total_weight += weight
        scores[path] = max(scores[path], weighted_sum / total_weight)
    return scores


def _proximity_weight(path: TagPath, other: TagPath) -> float:
    first, second = path.section, other.section
    if path.in_main != other.in_main:
        return _OTHER_SECTION
    if first is second:
        return 1.0
    is_nested = (
        first and second and (first.section is second or second.section is first)
    )
    return _NESTED_SECTION if is_nested or path.in_main else _OTHER_SECTION
