"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document has a segment tree in the ``token_tree`` column. Its leaves are short runs of whole
pre-tokens, and every node holds the character and token counts of its subtree. An edit uses the
character counts to locate the affected leaves, re-encodes only those, and updates their ancestors.
The column can be persisted with the documents and reused across any number of edits.
"""

from collections.abc import Callable
from functools import cached_property, partial

import numpy as np
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, size, struct, when

from ledgerwake.llm.corpus import sanitized_text
from ledgerwake.llm.vocabulary import SPLIT_PATTERN, read_ranks
from ledgerwake.llm.workers import make_row_udf

LEAF_CHARS = 256

# Pre-token boundaries that depend only on the two adjacent characters. Text can be split there and
# counted in chunks, and the boundary stays valid as long as edits don't touch those two characters.
_SAFE_BOUNDARY_PATTERN = regex.compile(
    r"(?<=\P{White_Space})(?=[ \t\r\n])|(?<=[\p{L}\p{N}])(?=\p{P})"
)
_TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"


def count_tokens(
    docs: DataFrame, ranks_path: str, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Add ``token_tree`` and ``n_tokens`` columns using a byte-level BPE rank file.

    Null text is treated as empty and has no tokens, and long texts are never truncated. Rows are
    processed independently, so duplicate rows and null ids need no special handling.
    """
    build_tree = partial(
        _build_tree, leaves=LeafSplitter(read_ranks(ranks_path), leaf_chars)
    )
    tree = make_row_udf(docs.sparkSession, build_tree, _TREE_TYPE)(sanitized_text())
    return docs.withColumns({"token_tree": tree, "n_tokens": _total_tokens(tree)})


def apply_edits(
    counted_docs: DataFrame,
    edits: Column,
    ranks_path: str,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Edit the ``text`` of counted documents, and update their ``token_tree`` and ``n_tokens``.

    ``edits`` is an array of ``start``, ``end`` and ``replacement`` structs, with offsets in code
    points of the original text. Adds ``reencoded_chars``, the number of characters re-encoded.

    Rows with null or empty edits are unchanged and never leave the JVM. An edit with a null offset
    is ignored, a null replacement deletes the range, and out-of-range offsets are clamped to the
    text. Where edits overlap, the shared characters belong to the edit that starts first.
    """
    edit_row = partial(
        _apply_row_edits, leaves=LeafSplitter(read_ranks(ranks_path), leaf_chars)
    )
    has_edits = coalesce(size(edits) > 0, lit(False))
    udf_input = struct(
        sanitized_text().alias("text"), "token_tree", edits.alias("edits")
    )
    return_type = f"struct<text: string, tree: {_TREE_TYPE}, reencoded: bigint>"
    result = make_row_udf(counted_docs.sparkSession, edit_row, return_type)(
        when(has_edits, udf_input)
    )
    tree = coalesce(result["tree"], "token_tree")
    return counted_docs.withColumns(
        {
            "text": coalesce(result["text"], "text"),
            "token_tree": tree,
            "n_tokens": _total_tokens(tree),
            "reencoded_chars": coalesce(result["reencoded"], lit(0)),
        }
    )


class LeafSplitter:
    """Splits text into leaves at the first safe boundary after ``leaf_chars`` and counts tokens.

    A shorter remainder is merged into the previous leaf. An edited leaf therefore splits only once
    it has doubled in size; until then the tree keeps its shape and only the ancestor sums change.
    """

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int):
        if leaf_chars < 1:
            raise ValueError("leaf_chars must be positive")
        self.ranks, self.leaf_chars = ranks, leaf_chars

    @cached_property
    def _encode(self) -> Callable[[str], list[int]]:
        return tiktoken.Encoding(
            "leaves",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        ).encode_ordinary

    def measure(self, text: str) -> np.ndarray:
        """Return one (character count, token count) row per leaf."""
        sizes, start = [], 0
        while start < len(text):
            boundary = _SAFE_BOUNDARY_PATTERN.search(text, start + self.leaf_chars)
            can_split = boundary and len(text) - boundary.start() >= self.leaf_chars
            end = boundary.start() if can_split else len(text)
            sizes.append((end - start, len(self._encode(text[start:end]))))
            start = end
        return np.array(sizes, np.int32).reshape(-1, 2)


class SegmentTree:
    """Character and token counts in heap order. Node 1 is the root, and leaves may be empty."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * capacity, 2), np.int32))
        tree.replace(capacity, 2 * capacity - 1, leaves)
        return tree

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the node, start and end of the leaf containing or nearest to ``position``."""
        node, start, chars = 1, 0, self.sums[:, 0]
        position = min(max(position, 0), chars[1] - 1)
        while 2 * node < len(chars):
            node *= 2
            if position >= start + chars[node]:
                start, node = start + int(chars[node]), node + 1
        return node, start, start + int(chars[node])

    def replace(self, first: int, last: int, leaves: np.ndarray) -> None:
        """Replace nodes ``first`` through ``last`` with new leaves, and update the sums."""
        sums = self.sums
        if len(leaves) > last - first + 1:
            all_leaves = np.concatenate(
                [sums[len(sums) // 2 : first], leaves, sums[last + 1 :]]
            )
            self.sums = SegmentTree.over(all_leaves[all_leaves[:, 0] > 0]).sums
            return
        sums[first : last + 1] = 0
        sums[first : first + len(leaves)] = leaves
        while first > 1:
            first, last = first // 2, last // 2
            children = sums[2 * first : 2 * last + 2]
            sums[first : last + 1] = children[0::2] + children[1::2]

    def as_row(self) -> tuple[list[int], list[int]]:
        return tuple(self.sums.T.tolist())


def _total_tokens(tree: Column) -> Column:
    return tree["tokens"][1].cast("bigint")


def _build_tree(text: str, leaves: LeafSplitter) -> tuple:
    return SegmentTree.over(leaves.measure(text)).as_row()


def _apply_row_edits(row: dict | None, leaves: LeafSplitter) -> tuple | None:
    if row is None:
        return None
    text = row["text"]
    stored_tree = row["token_tree"]
    reencoded_chars = 0
    tree = SegmentTree(
        np.array([stored_tree["chars"], stored_tree["tokens"]], np.int32).T
    )
    if tree.sums[1, 0] != len(text):
        raise ValueError("a text was changed after its tokens were counted")
    for start, end, replacement in reversed(_normalize_edits(row["edits"], len(text))):
        # Include one character of context on each side, as the edit may invalidate a boundary.
        first, region_start, _ = tree.leaf_at(start - 1)
        last, _, region_end = tree.leaf_at(end)
        region = text[region_start:start] + replacement + text[end:region_end]
        tree.replace(first, last, leaves.measure(region))
        text = text[:start] + replacement + text[end:]
        reencoded_chars = reencoded_chars + len(region)
    return text, tree.as_row(), reencoded_chars


def _normalize_edits(
    edits: list[dict | None], length: int
) -> list[tuple[int, int, str]]:
    """Sort the valid edits and trim them so that they lie within the text and don't overlap."""
    valid_edits = [
        edit for edit in edits if edit and None not in (edit["start"], edit["end"])
    ]
    trimmed, end = [], 0
    for edit in sorted(valid_edits, key=lambda edit: (edit["start"], edit["end"])):
        start = min(max(edit["start"], end), length)
        end = min(max(edit["end"], start), length)
        trimmed.append((start, end, edit["replacement"] or ""))
    return trimmed
