"""Extract the main text of web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

An article's paragraphs share a tag path from the root and contain long, heavily punctuated text.
For each path on a page, text length and punctuation count are computed as totals and as per-block
averages. These four features are smoothed across neighbouring paths, fused into one score and
thresholded relative to the page's best score. Smoothing preserves the short headings, lists and
quotes within an article. If an article spans several containers, each is scored on its own ratios.

Link text, hidden text and text in elements such as ``nav`` do not count towards a score. A class or
id that suggests boilerplate only lowers the score, since articles use such names too.
Pages are processed independently, so there is no shuffle and a large site cannot cause skew.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tantiem.llm.batches import Columns, add_computed_columns, sanitise_text
from tantiem.llm.html_blocks import HEADING_TAGS, Block, Element, parse_text_blocks

# Minimum fraction of the best score for a path to count as content.
SCORE_THRESHOLD = 0.3

# Tags that structure text rather than page layout. Paths that differ only in these share a region.
PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hgroup li ol p pre"
    " table tbody td tfoot th thead tr ul".split()
)
# Tags, and words in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside button dialog footer label menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog discussion footer masthead"
    " menu modal nav navbar navigation newsletter notice pagination popup promo reactions related"
    " replies reply respond responses share sidebar signup social sponsor sponsored subscribe"
    " widget".split()
)
# Boilerplate words that are just as likely to appear in an article's section titles.
BOILERPLATE_TITLE_WORDS = frozenset(
    "consent cookie cookies copyright discussion menu navigation reactions related social".split()
)
# CSS classes that mark an article's lead paragraph.
LEAD_CLASSES = frozenset("abstract intro lead lede standfirst summary".split())
PUNCTUATION = ".,;:!?…。，、；：！？؟،।"

_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
# Names such as "has-sidebar" or "tag-cookies" describe an element's context or topic, not its role.
_MODIFIER_WORDS = ("has", "with", "no", "tag", "category")
_MIN_UNLINKED_RATIO = 0.3
# Indices of the per-block features, and the strength of smoothing towards the region's features.
_RATIOS, _SMOOTHING = [1, 3], 0.9
# Score multiplier per step of tree distance between a region and the article's centre.
_DISTANCE_DECAY = 0.5
# Score multiplier if an element's names are all boilerplate words, and its upper bound if any is.
_WHOLLY_NAMED, _PARTLY_NAMED = 0.01, 0.25
# A div that contains only one of these is treated as a wrapper.
_FRAMED_TAGS = ("figure", "pre", "table")


class _PathStep(NamedTuple):
    tag: str
    classes: tuple[str, ...]
    place: int
    is_prose: bool
    weight: float = 1.0


Path = tuple[_PathStep, ...]

_LINK_STEP = _PathStep("a", (), 0, is_prose=True)


def extract_main_text(
    pages_df: DataFrame, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Add a ``text`` column with the article in each page's ``html``, blocks separated by blank lines.

    Null or empty pages, and pages with only boilerplate and links, yield an empty string. Markup
    may be unbalanced or truncated, and pages of any length are parsed in full. Tied paths are all
    kept. Each input row produces one output row, empty input gives empty output, and an existing
    ``text`` column is replaced.
    """

    def extract_batch(batch: pa.Array) -> Columns:
        return [[extract_article_text(html, threshold) for html in batch.to_pylist()]]

    return add_computed_columns(
        pages_df, [sanitise_text("html")], extract_batch, "text string"
    )


def extract_article_text(html: str, threshold: float = SCORE_THRESHOLD) -> str:
    """Extract the article text from a single HTML page."""
    path_blocks = _attach_paths(parse_text_blocks(html))
    features = _compute_path_features(path_blocks)
    if not features:
        return ""
    paths = list(features)
    feature_matrix = np.array(list(features.values()))
    headings = [
        path
        for path in paths
        if path[-1].tag in ("h1", "h2") and _path_weight(path) == 1
    ]
    top_heading = min((path[-1].tag for path in headings), default="")
    headlines = [path for path in headings if path[-1].tag == top_heading]
    declared_paths = _find_declared_article(path_blocks).intersection(paths)
    weights = np.array(list(map(_path_weight, paths)))
    eligible_paths = declared_paths - set(headlines) or set(paths)
    eligible_weights = weights * [path in eligible_paths for path in paths]
    regions, centre = _assign_regions(
        paths, feature_matrix, headlines, eligible_weights
    )
    if _path_weight(centre) <= _WHOLLY_NAMED and not declared_paths:
        return ""
    scores, ratios = score_paths(feature_matrix, regions)
    best_score, centre_ratio = max(
        pair for pair, region in zip(zip(scores, ratios), regions) if region == centre
    )
    # Normalise by the centre's weight so the article's own names do not penalise any part of it.
    weights = np.minimum(weights / max(_path_weight(centre), np.finfo(float).tiny), 1)
    scores, ratios = (
        np.minimum(scores, best_score) * weights,
        np.minimum(ratios, centre_ratio) * weights,
    )
    content_paths = {
        path
        for path, region, score in zip(paths, regions, scores)
        if score * _DISTANCE_DECAY ** _tree_distance(path, region, centre)
        >= threshold * best_score
    }
    article_paths = _find_article_paths(
        paths, declared_paths, headlines, centre
    ) | _find_lead_paths(paths, regions, centre)
    meets_threshold = (scores >= threshold * best_score) | (
        ratios >= threshold * centre_ratio
    )
    content_paths.update(article_paths.intersection(compress(paths, meets_threshold)))
    # Include paragraphs with the same markup as the article's, even if their container is short.
    patterns = {
        _strip_positions(_get_region(path))
        for path in content_paths & declared_paths
        if path[-1].is_prose
    }
    content_paths.update(
        path
        for path in article_paths
        if path[-1].is_prose and _strip_positions(_get_region(path)) in patterns
    )
    # The headline is often in a sibling of the element that contains the paragraphs.
    if top_heading == "h1" and content_paths.isdisjoint(headlines):
        content_paths.update(
            path
            for path in headlines
            if _common_prefix_length(path, centre) >= len(centre) - 2
        )
    return "\n\n".join(
        block.text for path, block in path_blocks if path in content_paths
    )


def score_paths(
    features: np.ndarray, regions: Sequence[Hashable]
) -> tuple[np.ndarray, np.ndarray]:
    """Return two scores per path: one from all four smoothed features, one from just the two ratios."""
    smoothed = _smooth_features(features, regions)
    return _fuse_features(smoothed), _fuse_features(smoothed[:, _RATIOS])


def _path_weight(path: Path) -> float:
    return math.prod(step.weight for step in path)


def _compute_path_features(
    path_blocks: Sequence[tuple[Path, Block]],
) -> dict[Path, tuple[float, ...]]:
    """Compute total and per-block length and punctuation for paths that are not mostly links."""
    block_stats = defaultdict(list)
    for path, block in path_blocks:
        unlinked_ratio, n_punctuation = 1 - block.linked_share, sum(
            map(block.text.count, PUNCTUATION)
        )
        block_stats[path].append(
            (
                unlinked_ratio * len(block.text),
                unlinked_ratio * n_punctuation,
                len(block.text),
                1,
            )
        )
    totals = {path: map(sum, zip(*rows)) for path, rows in block_stats.items()}
    return {
        path: (
            length,
            length / n_blocks,
            n_punctuation + 1,
            n_punctuation / n_blocks + 1,
        )
        for path, (length, n_punctuation, length_with_links, n_blocks) in totals.items()
        if length >= _MIN_UNLINKED_RATIO * length_with_links
    }


def _smooth_features(features: np.ndarray, regions: Sequence[Hashable]) -> np.ndarray:
    """Smooth each path's features towards its region's summed totals and length-weighted mean ratios."""
    region_to_id: dict[Hashable, int] = {}
    region_ids = [
        region_to_id.setdefault(region, len(region_to_id)) for region in regions
    ]
    contributions = features.copy()
    pooled = np.zeros((len(region_to_id), features.shape[1]))
    contributions[:, _RATIOS] *= (
        features[:, 0] / np.bincount(region_ids, features[:, 0])[region_ids]
    )[:, None]
    np.add.at(pooled, region_ids, contributions)
    return features + _SMOOTHING * (pooled[region_ids] - features)


def _fuse_features(features: np.ndarray) -> np.ndarray:
    return features.prod(axis=1) ** (1 / features.shape[1])


def _find_declared_article(path_blocks: Sequence[tuple[Path, Block]]) -> set[Path]:
    """Return the paths in the ``article`` or ``main`` element that contains the headline, if any.

    Teasers and comments also use ``article``, so on a page without a headline the element must be
    the only one that is not nested in another.
    """
    path_blocks = [
        (path, block)
        for path, block in path_blocks
        if _path_weight(path) > _WHOLLY_NAMED
    ]
    headlines = {path for path, _ in path_blocks if path[-1].tag == "h1"}
    containers = {"article": defaultdict(set), "main": defaultdict(set)}
    for path, block in path_blocks:
        for element in block.element.upwards():
            if element.tag in containers:
                containers[element.tag][element].add(path)
    for element in [] if headlines else list(containers["article"]):
        if sum(ancestor.tag == "article" for ancestor in element.upwards()) > 1:
            del containers["article"][element]
    for paths_by_element in containers.values():
        candidates = [
            paths
            for paths in paths_by_element.values()
            if paths & headlines or not headlines
        ]
        if len(candidates) == 1:
            return candidates[0]
    return set()


def _find_article_paths(
    paths: Sequence[Path],
    declared_paths: set[Path],
    headlines: Sequence[Path],
    centre: Path,
) -> set[Path]:
    """Return the paths that belong to the article regardless of their distance from its centre.

    These are the ``declared_paths``, excluding nested articles, which are comments or teasers. For
    a plain ``main`` element, only the subtree containing both the headline and the centre counts.
    With no declared paths, use containers that match the centre, unless it contains the headline.
    """

    def article_depth(path: Path) -> int:
        return sum(step.tag == "article" for step in path)

    if declared_paths.difference(headlines):
        h1_paths = [
            path
            for path in headlines
            if path[-1].tag == "h1" and not article_depth(centre)
        ]
        container = _strip_positions(
            centre[
                : max(
                    (_common_prefix_length(path, centre) for path in h1_paths),
                    default=0,
                )
            ]
        )
        descendants = (
            path
            for path in declared_paths
            if _strip_positions(path[: len(container)]) == container
        )
        return {
            path for path in descendants if article_depth(path) <= article_depth(centre)
        }
    if any(path[-1].tag == "h1" and _get_region(path) == centre for path in headlines):
        return set()
    return {
        path
        for path in paths
        if _strip_positions(_get_region(path)) == _strip_positions(centre)
    }


def _find_lead_paths(
    paths: Sequence[Path], regions: Sequence[Path], centre: Path
) -> set[Path]:
    """Return paths adjacent to and before the centre that follow the headline or have a lead class."""
    leads, after_headline = set(), False
    body_indices = (
        i
        for i, path in enumerate(paths)
        if regions[i] == centre and path[-1].tag != "h1"
    )
    for path in paths[: next(body_indices, 0)]:
        has_lead_class = any(LEAD_CLASSES.intersection(step.classes) for step in path)
        if (after_headline or has_lead_class) and _common_prefix_length(
            path, centre
        ) >= len(centre) - 1:
            leads.add(path)
        after_headline |= path[-1].tag == "h1"
    return leads


def _strip_positions(path: Path) -> Path:
    """Return the path without the positions that distinguish its anonymous divs."""
    return tuple(step._replace(place=0) if step.tag == "div" else step for step in path)


def _assign_regions(
    paths: Sequence[Path],
    features: np.ndarray,
    headlines: Sequence[Path],
    weights: np.ndarray,
) -> tuple[list[Path], Path]:
    """Return each path's region and the article's centre region.

    The centre has the highest density after applying the path ``weights``. Comments can outscore an
    article, so regions near the headline are boosted. If the headline is in the centre's parent and
    that parent is not the body, the two regions are merged.
    """
    regions = list(map(_get_region, paths))
    headline_regions = set(map(_get_region, headlines))
    boosts = [
        (
            4
            if region in headline_regions
            else 2 if _get_ancestors(region) & headline_regions else 1
        )
        for region in regions
    ]
    density = score_paths(features, regions)[0] * weights
    centre = regions[(density * boosts).argmax()]
    if (
        centre in headline_regions
        or centre[:-1] not in headline_regions
        or len(centre) == 2
    ):
        return regions, centre
    return [region[:-1] if region == centre else region for region in regions], centre[
        :-1
    ]


def _get_ancestors(region: Path) -> set[Path]:
    """Return a region's parent and any further ancestors below the body."""
    return {region[:-1], *(region[:depth] for depth in range(2, len(region)))}


def _get_region(path: Path) -> Path:
    while path[-1].is_prose:
        path = path[:-1]
    return path


def _tree_distance(path: Path, region: Path, centre: Path) -> int:
    """Return the tree distance from region to centre, or 0 for paragraphs in a child of the centre."""
    if region[:-1] == centre and path != region:
        return 0
    return len(centre) + len(region) - 2 * _common_prefix_length(region, centre)


def _common_prefix_length(left: Path, right: Path) -> int:
    mismatches = (
        depth for depth, steps in enumerate(zip(left, right)) if steps[0] != steps[1]
    )
    return next(mismatches, min(len(left), len(right)))


def _attach_paths(blocks: Sequence[Block]) -> list[tuple[Path, Block]]:
    """Drop boilerplate blocks and pair each remaining block with its tag path."""
    block_counts = Counter()
    text_lengths = Counter()
    h1_ancestors = set()
    main_ancestors = set()
    for block in blocks:
        for element in block.element.upwards():
            block_counts[element] += 1
            text_lengths[element] += len(block.text)
        if block.element.tag == "h1":
            h1_ancestors.update(block.element.upwards())
    for element in block_counts:
        if element.tag == "main" and "hidden" not in element.names:
            main_ancestors.update(element.upwards())
    wrappers = {
        ancestor
        for element in block_counts
        if element.tag in _FRAMED_TAGS
        for ancestor in element.upwards()
        if ancestor.tag == "div" and block_counts[ancestor] == block_counts[element]
    }
    paths = {None: ()}
    half_page_length = max(text_lengths.values(), default=0) / 2
    for index, element in enumerate(sorted(block_counts, key=lambda el: el.depth)):
        if (parent_path := paths.get(element.parent)) is None or _is_boilerplate(
            element
        ):
            continue
        # Some sites wrap a whole page in a form or a misleading class.
        wraps_page = (
            element in main_ancestors
            or element in h1_ancestors
            and text_lengths[element] > half_page_length
        )
        anchor = (
            ()
            if _is_named_by_title(element, parent_path)
            else tuple(element.anchor.split())
        )
        weight = (
            1 if wraps_page else _weight_by_names(element.tag, element.names + anchor)
        )
        # Anonymous containers can only be distinguished by position.
        classes = element.classes or anchor
        is_anonymous = element.tag == "td" or element.tag == "div" and not classes
        position = (
            index
            if is_anonymous and block_counts[element] > 1 and element not in wrappers
            else 0
        )
        is_article_section = element.tag == "section" and any(
            step.tag == "article" for step in parent_path
        )
        is_prose = (
            element.tag in PROSE_TAGS
            or element in wrappers
            or is_article_section
            and not classes
        )
        step = _PathStep(
            element.tag, classes, position, is_prose and not position, weight
        )
        paths[element] = (*parent_path, step)
    content_blocks = (block for block in blocks if block.element in paths)
    return [
        (paths[block.element] + (_LINK_STEP,) * (block.linked_share == 1), block)
        for block in content_blocks
    ]


def _is_named_by_title(element: Element, parent_path: Path) -> bool:
    in_content = any(step.tag in ("article", "main") for step in parent_path)
    words = {word.lower() for word in _WORD.findall(element.anchor)}
    return (
        element.tag in HEADING_TAGS
        or in_content
        and words & BOILERPLATE_WORDS <= BOILERPLATE_TITLE_WORDS
    )


def _is_boilerplate(element: Element) -> bool:
    if element.tag in BOILERPLATE_TAGS or "hidden" in element.names:
        return True
    if element.tag == "header" or "header" in element.names and element.depth <= 2:
        return not any(
            ancestor.tag in ("article", "main", "section")
            for ancestor in element.upwards()
        )
    return False


def _weight_by_names(tag: str, names: Sequence[str]) -> float:
    """Return a weight that falls with the share of boilerplate words in ``names``. Forms get the minimum."""
    tokenised_names = [[word.lower() for word in _WORD.findall(name)] for name in names]
    role_words = (
        word
        for words in tokenised_names
        if words[0] not in _MODIFIER_WORDS
        for word in words
    )
    boilerplate_ratio = sum(word in BOILERPLATE_WORDS for word in role_words) / max(
        sum(map(len, tokenised_names)), 1
    )
    if tag == "form":
        return _WHOLLY_NAMED
    return (
        min(_WHOLLY_NAMED**boilerplate_ratio, _PARTLY_NAMED) if boilerplate_ratio else 1
    )
