"""Token counts from a transducer compiled out of a vocabulary's merge rules.

A word's tokens are those that merging would give, but no merging is done: every
prefix of a word has one last token, the only one that may follow the token
before it, so a machine that reads a word byte by byte can keep the few token
starts that are still open and tell by how much each byte changes the count.
States that agree in these are one state, whatever word led there; they are
compiled when first reached.

Long texts are counted in chunks.  White space ends every word, so what a chunk
does to any state before it is told by the text up to its first white space, the
tokens from there to its last, and the text after that.  Such maps compose in
any grouping, and are combined in pairs.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from cdclens.llm.packing import byte_letters, read_vocabulary
from cdclens.llm.texts import id_and_text, read_documents

TOKEN_LIMIT = 2048
CHUNK = 1 << 16
KEPT_WORDS = 600_000
KEPT_STATES = 200_000
"""What a task remembers before it starts afresh; counts don't depend on it."""

END = "</w>"
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
"""White space as the library has it, which leaves out the separators \\x1c to \\x1f."""


class Transducer:
    """Reads the symbols of a word and tells by how many tokens each one changes the count."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        self.halves = {a + b: (a, b) for a, b in reversed(merges)}
        self.edges: dict[tuple[str, int], list[tuple[str, int]]] = {}
        self.children: list[dict[str, int]] = [{}]
        self.token: list[str | None] = [None]
        for token in sorted(vocabulary):
            symbols = [*token[: -len(END) - 1], token[-len(END) - 1 :]] if token.endswith(END) and len(token) > len(END) else [*token]
            if len(symbols) > 1 and not self.made(token):
                continue
            at = 0
            for s in symbols:
                if s not in self.children[at]:
                    self.children[at][s] = len(self.children)
                    self.children.append({})
                    self.token.append(None)
                at = self.children[at][s]
            self.token[at] = token
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.moves: list[dict[str, tuple[int, int]]] = []
        self.state((), None)

    def made(self, token: str) -> bool:
        """Whether merging the token's own symbols gives it back."""
        if token not in self.halves:
            return len(token.removesuffix(END)) == 1
        first, second = self.halves[token]
        return self.made(first) and self.made(second) and self.follows(first, second, self.ranks[first, second])

    def edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The tokens that stand at one end (0: left, 1: right) while a token is merged, and the rank that ends each."""
        if (token, side) not in self.edges:
            found, until, at = [], len(self.ranks), token
            while True:
                found.append((at, until))
                if at not in self.halves:
                    break
                until, at = self.ranks[self.halves[at]], self.halves[at][side]
            self.edges[token, side] = found
        return self.edges[token, side]

    def follows(self, first: str | None, second: str, below: int | None = None) -> bool:
        """Whether two tokens may stand side by side: no merge across their border comes before those within them.

        Of equal merges the left one comes first.  ``below`` leaves out merges from that rank on.
        """
        if first is None:
            return True
        ranks, below = self.ranks, len(self.ranks) if below is None else below
        for a, a_until in self.edge(first, 1):
            for b, b_until in self.edge(second, 0):
                rank = ranks.get((a, b), below)
                if rank < below and rank < a_until and rank <= b_until:
                    return False
        return True

    def state(self, starts: tuple, last: str | None) -> int:
        """starts: for each place where a token may have begun, its node, the token before it and the tokens less since."""
        key = (starts, last)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
        return self.numbers[key]

    def compile(self, state: int, symbol: str) -> tuple[int, int]:
        starts, last = self.states[state]
        after = [(self.children[node].get(symbol), before, less) for node, before, less in (*starts, (0, last, 0))]
        after = [x for x in after if x[0] is not None]
        token, less = next((t, less) for node, before, less in after if (t := self.token[node]) is not None and self.follows(before, t))
        change = 1 - less
        open_starts = tuple((node, before, less + change) for node, before, less in after if self.children[node])
        self.moves[state][symbol] = move = self.state(open_starts, token), change
        return move

    def count(self, symbols: list[str]) -> int:
        state = total = 0
        for s in symbols:
            move = self.moves[state].get(s) or self.compile(state, s)
            state, change = move
            total += change
        return total


class Part(NamedTuple):
    """What a chunk does to the count: text before its first white space, tokens up to its last, text from there.

    With no white space, ``tokens`` is None and all its text stands in ``head``.
    """

    head: str
    tokens: int | None
    tail: str


class TokenCounter:
    """Counts tokens as the library does for vocabularies that lower-case and drop white space."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
        self.transducer = Transducer(model["model"]["vocab"], merges)
        self.letters = {b: c for c, b in byte_letters().items()}
        self.special = re.compile("|".join(re.escape(t["content"]) for t in model["added_tokens"]) or r"(?!)")
        words = next(p["pattern"]["Regex"] for p in model["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(words)
        self.space = re.compile(SPACE)
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Tokens of a text without white space, which may hold several of the vocabulary's words."""
        if len(self.known) >= KEPT_WORDS:
            self.known.clear()
        if len(self.transducer.states) >= KEPT_STATES:
            self.transducer.forget()
        total = 0
        for part in self.words.findall(word):
            symbols = [self.letters[b] for b in part.encode()]
            symbols[-1] += END
            total += self.transducer.count(symbols)
        self.known[word] = total
        return total

    def plain(self, text: str) -> int:
        known, total = self.known, 0
        for word in text.split(" "):
            count = known.get(word)
            total += self.word(word) if count is None else count
        return total

    def part(self, chunk: str) -> Part:
        first, last = chunk.find(" "), chunk.rfind(" ")
        return Part(chunk, None, "") if first < 0 else Part(chunk[:first], self.plain(chunk[first:last]), chunk[last:])

    def joined(self, a: Part, b: Part) -> Part:
        if a.tokens is None:
            return Part(a.head + b.head, b.tokens, b.tail)
        if b.tokens is None:
            return Part(a.head, a.tokens, a.tail + b.head)
        return Part(a.head, a.tokens + self.plain(a.tail + b.head) + b.tokens, b.tail)

    def count(self, text: str, chunk: int = CHUNK) -> int:
        names = self.special.findall(text)
        return len(names) + sum(self.between(t, chunk) for t in (self.special.split(text) if names else [text]))

    def between(self, text: str, chunk: int) -> int:
        """Tokens of a text without special names; white space is one space each, and Σ is lower-cased as anywhere in a word."""
        text = self.space.sub(" ", unicodedata.normalize("NFC", text)).replace("Σ", "σ").lower()
        if len(text) <= chunk:
            return self.plain(text)
        parts = [self.part(text[i : i + chunk]) for i in range(0, len(text), chunk)]
        while len(parts) > 1:
            parts = [self.joined(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return self.plain(parts[0].head) + (parts[0].tokens or 0) + self.plain(parts[0].tail)


@lru_cache(maxsize=2)
def _counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def _counts(vocabulary: str, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(vocabulary).count
        for batch in batches:
            text = batch.column(1)
            tokens = [count(t.as_py()) for t in text]
            size = text.cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.as_buffer()) if t.is_valid else 0 for t in size], pa.int64()), pa.array(tokens, pa.int64()), pa.array([t > limit for t in tokens], pa.bool_())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return counts


def token_counts(docs: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than ``limit`` tokens.

    ``vocabulary`` is the text of a tokenizer's JSON file with merge rules, word
    ends and lower-casing.  A null text has no bytes and no tokens; every row
    gives one row, repeated ones too.
    """
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_tokens long, over_limit boolean"
    return id_and_text(docs).mapInArrow(_counts(vocabulary, limit), schema)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of all documents in the lower-casing vocabulary."""
    return token_counts(read_documents(spark, tables), read_vocabulary("word_bpe_49k.json"))
