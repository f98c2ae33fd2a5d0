"""Markup, text and position features for classifying DOM nodes as article content or boilerplate."""

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np

from tillwatch.llm.dom import Page
from tillwatch.llm.tree_field import Forest

NODE_KINDS = ("box", "text")
_ANCESTOR_MARKS = 10
# Semantic HTML tags that mark main content and boilerplate, respectively.
_MAIN_CONTENT_TAGS = frozenset(["article", "main"])
_BOILERPLATE_TAGS = frozenset(["aside", "dialog", "footer", "header", "nav"])
# Keywords typical of short notices, forms and comment headings.
_BOILERPLATE_CUES = re.compile(
    r"©|\b(?:advertis|all rights|comment|cookie|copyright|log ?in|newsletter|privacy|related|reply|share|sign ?[iu]"
    r"|sponsor|subscribe|wrote|says)"
)


def build_forest(pages: list[Page]) -> Forest:
    """Build a `Forest` from the nodes of `pages`, preserving their order and hashing their features."""
    parents, depths, kinds, counts, features = [], [], [], [], []
    for page in pages:
        root = len(parents)
        for node, node_features in zip(page.nodes, extract_node_features(page)):
            parents.append(root + node.parent if node.parent >= 0 else -1)
            depths.append(depths[parents[-1]] + 1 if node.parent >= 0 else 0)
            kinds.append(bool(node.text))
            counts.append(len(node_features))
            features += node_features
    hashes = {feature: zlib.crc32(feature.encode()) for feature in set(features)}
    features = list(map(hashes.__getitem__, features))
    return Forest(
        *(
            np.array(values, np.int64)
            for values in (parents, depths, kinds, counts, features)
        )
    )


def extract_node_features(page: Page) -> Iterator[list[str]]:
    """Yield the list of features for each node.

    The spine is the path from the root to the headline. Every other node belongs to a branch off that path and
    inherits the branch-level features, including the amount of text between the branch and the headline.
    """
    nodes = page.nodes

    def sum_subtrees(values) -> list[int]:
        prefix_sums = [0, *accumulate(values)]
        return [
            prefix_sums[node.end] - prefix_sums[index]
            for index, node in enumerate(nodes)
        ]

    chars = sum_subtrees(len(node.text) for node in nodes)
    non_link_chars = sum_subtrees(len(node.text) - node.link_chars for node in nodes)
    blocks = sum_subtrees(bool(node.text) for node in nodes)
    controls = sum_subtrees(node.controls for node in nodes)
    cues = sum_subtrees(
        len(node.text) < 200 and bool(_BOILERPLATE_CUES.search(node.text.lower()))
        for node in nodes
    )
    link_density = [
        round(4 * (total - non_link) / (total or 1))
        for total, non_link in zip(chars, non_link_chars)
    ]
    sibling_counts = Counter(
        (node.parent, node.tag, node.names, bool(node.text)) for node in nodes
    )
    direct_chars = Counter()
    for node in nodes:
        direct_chars[node.parent] += len(node.text) - node.link_chars
    top_container = max(0, max(direct_chars, key=direct_chars.get))
    zones = _classify_zones(page)
    has_main_zone = 1 in zones
    headline, confidence = _find_headline(page, zones)
    spine = {
        node.parent: index
        for index, node in enumerate(nodes)
        if index <= headline < node.end
    }

    inherited = {-1: ((), [], False)}
    for index, node in enumerate(nodes):
        path_tokens, branch_features, in_repeated_group = inherited[node.parent]
        kind = NODE_KINDS[bool(node.text)]
        parent = max(0, node.parent)
        repeat_count = min(
            3, sibling_counts[node.parent, node.tag, node.names, bool(node.text)]
        )
        if spine.get(node.parent) == index:
            branch_features = [f"spine {kind} {confidence}"]
        elif node.parent in spine:
            distance_bin = min(
                11,
                (
                    non_link_chars[spine[node.parent]] - non_link_chars[headline]
                ).bit_length(),
            )
            prefix = f"branch {index > headline} {confidence} {(distance_bin + 6) // 7}"
            branch_features = [
                f"{prefix} between {distance_bin}",
                f"{prefix} tag {node.tag} {kind} {bool(node.names)}",
                f"{prefix} from {nodes[parent].tag}",
                f"branch links {link_density[index]} {kind}",
                f"branch cues {cues[index] > 0} controls {controls[index] > 0} {kind}",
            ]
        path_tokens = (*path_tokens, node.tag, *node.names)[-_ANCESTOR_MARKS:]
        inherited[index] = (
            path_tokens,
            branch_features,
            in_repeated_group
            or (repeat_count == 3 and spine.get(node.parent) != index),
        )
        yield [
            *branch_features,
            *(f"under {token}" for token in dict.fromkeys(path_tokens)),
            *(f"named {name}" for name in node.names),
            f"tag {node.tag} {kind} in {nodes[parent].tag}",
            f"unlike {kind} {bool(node.names)} {repeat_count} {node.parent == top_container}",
            f"zone {kind} {zones[index]} {has_main_zone}",
            f"length {kind} {min(9, (chars[index] // (blocks[index] or 1)).bit_length())}",
            f"links {kind} {link_density[index]} in {link_density[parent]}",
            f"share {kind} {(8 * non_link_chars[index] // (non_link_chars[0] or 1)).bit_length()}",
            f"fullest {kind} {top_container <= index < nodes[top_container].end} {index <= top_container < node.end}",
            f"series {kind} {repeat_count} {in_repeated_group}",
            f"cues {kind} {cues[index] > 0} controls {controls[index] > 0}",
        ]


def _classify_zones(page: Page) -> list[int]:
    """Classify each node by its enclosing semantic tags: 1 for main content, -1 for boilerplate, otherwise 0."""
    zones = {-1: 0}
    for index, node in enumerate(page.nodes):
        zone = zones[node.parent]
        if node.tag in _BOILERPLATE_TAGS and (node.tag, zone) != ("header", 1):
            zone = -1
        zones[index] = zone or int(node.tag in _MAIN_CONTENT_TAGS)
    return list(zones.values())[1:]


def _find_headline(page: Page, zones: list[int]) -> tuple[int, int]:
    """Return the index of the most likely headline node and a confidence level from 0 to 2.

    A text block scores higher if it matches the page title, is a heading, is in the main content or is followed by
    body text. Falls back to the longest text if no block scores high enough.
    """
    title = page.title.casefold()
    leaves = [index for index, node in enumerate(page.nodes) if node.text]
    non_link_chars = [
        len(page.nodes[leaf].text) - page.nodes[leaf].link_chars for leaf in leaves
    ]

    def score_leaf(position: int) -> tuple[int, int, int]:
        node = page.nodes[leaves[position]]
        zone = zones[leaves[position]]
        shorter, longer = sorted((len(node.text), len(title)))
        matches_title = 3 * shorter >= longer and (
            node.text.casefold() in title or title in node.text.casefold()
        )
        score = 2 * matches_title + {"h1": 3, "h2": 1}.get(node.tag, 0)
        if score:
            precedes_body = sum(non_link_chars[position + 1 : position + 3]) >= 80
            is_link = non_link_chars[position] == 0
            is_short = non_link_chars[position] < 16
            score += 3 * zone + precedes_body - 2 * is_link - is_short
        return score * (score >= 2), zone, non_link_chars[position]

    if not leaves:
        return 0, 0
    best = max(range(len(leaves)), key=score_leaf)
    return leaves[best], min(2, (score_leaf(best)[0] + 1) // 3)
