"""Token counts that follow edits without encoding whole documents again.

A document is divided into leaves of a few hundred characters, and a segment tree over them
holds how many characters and tokens each subtree has. Leaves begin where a pre-token must
begin whatever stands further away: at a single space between two other characters. An edit
finds its leaves by descending the tree. Only they and one neighbour on each side, whose
characters decide where pre-tokens begin, are encoded again. Then the sums above them change.

The trees are an ordinary column, so they can be stored beside the documents and updated when
the next edits arrive.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalens.llm.byte_bpe import SPACE, ByteBpe, vocabulary

LEAF_CHARS = 200
SAFE_START = re.compile(f"(?<=[^{SPACE}]) (?=[^{SPACE}])")

TREE = "struct<chars:array<long>,tokens:array<long>>"
RESULT = pa.struct([("text", pa.string()), ("chars", pa.list_(pa.int64())),
                    ("tokens", pa.list_(pa.int64())), ("encoded_chars", pa.int64())])


def leaf_texts(text: str) -> list[str]:
    """Cut ``text`` at the first safe start after every :data:`LEAF_CHARS` characters."""
    leaves, at = [], 0
    while at < len(text):
        found = SAFE_START.search(text, at + LEAF_CHARS)
        end = found.start() if found else len(text)
        leaves.append(text[at:end])
        at = end
    return leaves or [""]


class SumTree:
    """Sums over a list of numbers: node ``k`` covers nodes ``2k`` and ``2k + 1``."""

    def __init__(self, leaves: list[int]):
        self.width = 1 << (len(leaves) - 1).bit_length()
        self.nodes = np.zeros(2 * self.width, dtype=np.int64)
        self.nodes[self.width:self.width + len(leaves)] = leaves
        size = self.width
        while size > 1:
            level = self.nodes[size:2 * size]
            self.nodes[size // 2:size] = level[::2] + level[1::2]
            size //= 2

    @classmethod
    def of(cls, nodes: np.ndarray) -> SumTree:
        tree = cls.__new__(cls)
        tree.nodes, tree.width = nodes, len(nodes) // 2
        return tree

    def total(self) -> int:
        return int(self.nodes[1])

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds position ``at``, and the sum before that leaf."""
        node, before = 1, 0
        while node < self.width:
            node *= 2
            if at >= before + self.nodes[node] and self.nodes[node + 1]:
                before += int(self.nodes[node])
                node += 1
        return node - self.width, before

    def set(self, leaf: int, value: int) -> None:
        node = leaf + self.width
        change = value - self.nodes[node]
        while node and change:
            self.nodes[node] += change
            node //= 2


class CountedText:
    """A text with its trees of characters and tokens."""

    def __init__(self, text: str, chars: SumTree, tokens: SumTree, bpe: ByteBpe):
        self.text, self.chars, self.tokens, self.bpe = text, chars, tokens, bpe
        self.encoded_chars = 0

    @classmethod
    def build(cls, text: str, bpe: ByteBpe) -> CountedText:
        leaves = leaf_texts(text)
        return cls(text, SumTree([len(x) for x in leaves]),
                   SumTree([len(bpe.encode(x)) // 4 for x in leaves]), bpe)

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``start`` on by ``inserted``."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(removed, 0), len(self.text))
        first, before = self.chars.find(start)
        last, _ = self.chars.find(end)
        width = self.chars.width
        sizes = self.chars.nodes[width:]
        if first:
            first -= 1
            before -= int(sizes[first])
        last = min(last + 1, width - 1)
        after = before + int(sizes[first:last + 1].sum())
        region = self.text[before:start] + inserted + self.text[end:after]
        self.text = self.text[:before] + region + self.text[after:]
        self.encoded_chars += len(region)
        leaves = leaf_texts(region)
        chars = [len(x) for x in leaves]
        tokens = [len(self.bpe.encode(x)) // 4 for x in leaves]
        if len(leaves) == last - first + 1:
            for k, (c, t) in enumerate(zip(chars, tokens), first):
                self.chars.set(k, c)
                self.tokens.set(k, t)
        else:  # other leaves move, but keep their counts
            used = np.flatnonzero(sizes)[-1] + 1 if sizes.any() else 0
            counts = self.tokens.nodes[width:]
            self.chars = SumTree([*sizes[:first], *chars, *sizes[last + 1:used]])
            self.tokens = SumTree([*counts[:first], *tokens, *counts[last + 1:used]])


def counted(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``docs`` with a column ``tree`` of character and token sums; null texts are empty.

    The number of tokens of a document is ``tree.tokens[1]``.
    """
    @F.arrow_udf(TREE)
    def trees(texts: pa.Array) -> pa.Array:
        bpe = vocabulary(vocabulary_path)
        built = [CountedText.build(t.as_py(), bpe) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([b.chars.nodes for b in built], pa.list_(pa.int64())),
             pa.array([b.tokens.nodes for b in built], pa.list_(pa.int64()))],
            names=["chars", "tokens"])

    return docs.withColumn("tree", trees(F.coalesce("text", F.lit(""))))


def _apply(text: Column, tree: Column, edits: Column, vocabulary_path: str) -> Column:
    @F.arrow_udf("struct<text:string,chars:array<long>,tokens:array<long>,encoded_chars:long>")
    def applied(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        bpe = vocabulary(vocabulary_path)
        rows = []
        for text, tree, changes in zip(texts, trees, edits):
            doc = CountedText(text.as_py(), *(
                SumTree.of(np.array(tree[name].values)) for name in ("chars", "tokens")), bpe)
            for change in changes.as_py() or ():
                doc.edit(change["start"] or 0, change["removed"] or 0, change["inserted"] or "")
            rows.append({"text": doc.text, "chars": doc.chars.nodes, "tokens": doc.tokens.nodes,
                         "encoded_chars": doc.encoded_chars})
        return pa.array(rows, RESULT)
    return applied(text, tree, edits)


def edited(trees: DataFrame, edits: DataFrame, vocabulary_path: str) -> DataFrame:
    """Apply ``edits`` to documents from :func:`counted` and bring their trees up to date.

    ``edits`` has ``doc_id, step, start, removed, inserted``. A document's edits apply in the
    order of ``step``, and each counts characters in the text that the one before left. Edits
    beyond the end are moved to it, nulls change nothing, and edits without a document are
    ignored. A repeated document gets all edits in every copy. ``encoded_chars`` tells how much
    text had to be encoded again.
    """
    listed = edits.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("__edited")).agg(
        F.sort_array(F.collect_list(F.struct("step", "start", "removed", "inserted")))
        .alias("__edits"))
    joined = trees.join(listed, F.col("doc_id") == F.col("__edited"), "left")
    changed = joined.withColumn("__new", _apply(
        F.coalesce("text", F.lit("")), F.col("tree"), F.col("__edits"), vocabulary_path))
    return changed.select(
        *[c for c in trees.columns if c not in ("text", "tree", "encoded_chars")],
        F.col("__new.text").alias("text"),
        F.struct("__new.chars", "__new.tokens").alias("tree"),
        F.col("__new.encoded_chars").alias("encoded_chars"))
