"""Token counts of documents that are kept up to date while the documents are edited.

A text falls into pre-tokens, the pieces that a byte-pair encoding never merges across. They are
grouped into leaves of a segment tree whose nodes hold the characters and tokens below them. Edits
re-encode only the leaves they touch and the text around them up to the point where old and new
pre-tokens agree again; then the sums above those leaves are renewed. All edits of a text are made in
one pass, so the work grows with the text and the edits, not with their product.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits text into pre-tokens for byte-level encodings.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LEAF_PIECES = 64
#: Where a pre-token ends never depends on more than this many characters after it.
CONTEXT = 3


class PieceCounts(dict):
    """Tokens by pre-token for an encoding; forgets all of them when it holds ``limit``."""

    def __init__(self, ranks: dict[bytes, int], limit: int = 300_000):
        super().__init__()
        self.encoding = tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(PRE_TOKENS).findall
        self.limit = limit

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        count = self[piece] = len(self.encoding.encode_ordinary(piece))
        return count


@lru_cache(maxsize=2)
def piece_counts(ranks: bytes) -> PieceCounts:
    """Counts for the content of a rank file: a base64 token and its rank on each line."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return PieceCounts({base64.b64decode(token): int(rank) for token, rank in pairs})


class TokenTree:
    """The tokens of one text, by leaf and in total."""

    def __init__(self, text: str, counts: PieceCounts):
        self.counts, self.text, self.encoded_chars = counts, text, 0
        self._build(self._leaves(counts.split(text), 0))

    def _leaves(self, pieces: list[str], wanted: int) -> list[tuple[int, int]]:
        """Characters and tokens of ``wanted`` leaves that share the pieces, or of another number of
        leaves if those would be too short or too long."""
        if not wanted * LEAF_PIECES // 4 <= len(pieces) <= wanted * LEAF_PIECES * 2:
            wanted = -(-len(pieces) // LEAF_PIECES)
        cuts = [len(pieces) * i // wanted for i in range(wanted + 1)] if wanted else []
        groups = [pieces[i:j] for i, j in pairwise(cuts)]
        leaves = [(sum(map(len, g)), sum(map(self.counts.__getitem__, g))) for g in groups]
        self.encoded_chars += sum(chars for chars, _ in leaves)
        return leaves

    def _build(self, leaves: list[tuple[int, int]]) -> None:
        size = 1
        while size < len(leaves):
            size *= 2
        self.size, self.n_leaves = size, len(leaves)
        padding = [0] * (size - len(leaves))
        self.chars = [0] * size + [chars for chars, _ in leaves] + padding
        self.tokens = [0] * size + [tokens for _, tokens in leaves] + padding
        for node in range(size - 1, 0, -1):
            self._renew(node)

    def _renew(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def _find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and the characters before that leaf."""
        node, before = 1, 0
        while node < self.size:
            node *= 2
            if position >= before + self.chars[node]:
                before += self.chars[node]
                node += 1
        return node - self.size, before

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Put new text in place of the characters from a start to an end, for each ``(start, end, new)``
        of ``edits``. They refer to the text before the call, ascend and don't overlap."""
        parts, copied = [], 0
        for start, end, new in edits:
            parts += self.text[copied:start], new
            copied = end
        self.text = "".join([*parts, self.text[copied:]])
        if not self.n_leaves:
            self._build(self._leaves(self.counts.split(self.text), 0))
            return
        changes, done, shift = [], 0, 0
        while done < len(edits):
            first, begin = self._find(max(edits[done][0] - CONTEXT, 0))
            after, end = first + 1, begin + self.chars[self.size + first]
            begin, pieces = begin + shift, []
            while True:
                # The region takes in all edits that could change where its last piece ends.
                while done < len(edits) and edits[done][0] < end + CONTEXT:
                    start, stop, new = edits[done]
                    while end < stop:
                        end += self.chars[self.size + after]
                        after += 1
                    shift += len(new) - (stop - start)
                    done += 1
                found = self.counts.split(self.text, begin, end + shift + CONTEXT)
                reached = min(end + shift + CONTEXT, len(self.text))
                while reached > end + shift:
                    reached -= len(found.pop())
                pieces += found
                if reached == end + shift:  # the next leaf still begins with a piece of its own
                    break
                begin = reached
                end += self.chars[self.size + after]
                after += 1
            changes.append((first, after, self._leaves(pieces, after - first)))
        self._change(changes)

    def _change(self, changes: list[tuple[int, int, list[tuple[int, int]]]]) -> None:
        """Put new leaves in place of those from a first to before a last one, and renew the sums."""
        if all(len(leaves) == after - first for first, after, leaves in changes):
            nodes = set()
            for first, _, leaves in changes:
                for i, leaf in enumerate(leaves, self.size + first):
                    self.chars[i], self.tokens[i] = leaf
                    nodes.add(i // 2)
            while nodes and max(nodes):
                for node in nodes:
                    self._renew(node)
                nodes = {node // 2 for node in nodes}
            return
        old = list(zip(self.chars[self.size:], self.tokens[self.size:]))[:self.n_leaves]
        whole, copied = [], 0
        for first, after, leaves in changes:
            whole += old[copied:first] + leaves
            copied = after
        self._build(whole + old[copied:])


def count_tokens_after_masking(docs: DataFrame, ranks: bytes, pattern: str, mask: str) -> DataFrame:
    """Token counts of whole texts before and after every match of ``pattern`` becomes ``mask``.

    ``ranks`` is the content of a rank file. Returns ``doc_id, n_tokens, n_edits, n_tokens_masked,
    chars_encoded_again`` for each row of ``docs(doc_id, text)``. A NULL text counts as empty; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, find = piece_counts(shared.value), regex.compile(pattern).finditer
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py()
                edits = [(*m.span(), mask) for m in find(text)]
                tree = TokenTree(text, counts)
                n_tokens, encoded = tree.n_tokens, tree.encoded_chars
                tree.replace(edits)
                rows.append((n_tokens, len(edits), tree.n_tokens, tree.encoded_chars - encoded))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [[]] * 4))],
                ["doc_id", "n_tokens", "n_edits", "n_tokens_masked", "chars_encoded_again"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(count, f"doc_id {kind}, n_tokens bigint, n_edits bigint, n_tokens_masked bigint, "
                               "chars_encoded_again bigint"))
