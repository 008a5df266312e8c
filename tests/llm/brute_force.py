"""Brute-force reference implementations of the text similarity operators."""

from collections import defaultdict
from itertools import combinations


def shingle_set(words: list[str], shingle_size: int = 5) -> set[tuple]:
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def similar_pairs(sets: dict, threshold: float = 0.8) -> list[tuple]:
    def jaccard(left: set, right: set) -> float:
        intersection_size = len(left & right)
        return intersection_size and intersection_size / (
            len(left) + len(right) - intersection_size
        )

    return [
        (left, right)
        for left, right in combinations(sets, 2)
        if jaccard(sets[left], sets[right]) >= threshold
    ]


def connected_components(nodes, edges: list[tuple]) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if component_ids[edge[0]] != component_ids[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def jaccard_classes(
    texts: dict[int, str | None], threshold: float = 0.8
) -> dict[int, tuple[int, int]]:
    """Return each document's cluster ID and its degree in the similarity graph."""
    pairs = similar_pairs(
        {
            doc_id: shingle_set((text or "").lower().split())
            for doc_id, text in texts.items()
        },
        threshold,
    )
    endpoints = [doc_id for pair in pairs for doc_id in pair]
    return {
        doc_id: (root, endpoints.count(doc_id))
        for doc_id, root in connected_components(texts, pairs).items()
    }


def repeated_positions(
    texts: dict[int, str | None], min_words: int
) -> dict[int, tuple[set[int], set[int]]]:
    """For each document, return the word positions duplicated across documents and the subset to be removed."""
    span_groups = defaultdict(list)
    paragraph_shingles = {}
    for doc_id, text in texts.items():
        words, position = (text or "").lower().split(), 0
        for start in range(len(words) - min_words + 1):
            span_groups[" ".join(words[start : start + min_words])].append(
                (doc_id, start, start + min_words)
            )
        for line_words in map(str.split, (text or "").lower().split("\n")):
            if len(line_words) >= min_words:
                paragraph_shingles[doc_id, position, position + len(line_words)] = (
                    shingle_set(line_words)
                )
            position += len(line_words)
    for span, root in connected_components(
        paragraph_shingles, similar_pairs(paragraph_shingles)
    ).items():
        span_groups[root].append(span)

    positions_by_doc = {doc_id: (set(), set()) for doc_id in texts}
    for spans in span_groups.values():
        doc_ids = {doc_id for doc_id, _, _ in spans}
        for doc_id, start, end in spans if len(doc_ids) > 1 else []:
            for positions in positions_by_doc[doc_id][: 1 + (doc_id > min(doc_ids))]:
                positions.update(range(start, end))
    return positions_by_doc
