"""Which tokens of two tokenizers cover the same bytes of a text.

Where a token of either tokenizer ends at the same byte, the text is cut; the tokens
between two cuts form a group. All tokens of a group are linked with each other, and
links are weighed by the number of documents that hold them anywhere in the corpus.

The ends of both token sequences are merged along merge paths: binary searches along
evenly spaced diagonals divide the merge into pieces of equal work that need nothing
from each other. A group that lies in two pieces is put together afterwards.

No token reaches across the white space between two words, so a word is tokenized and
aligned once in a chunk of documents, however often it occurs there. For the weights
every chunk sends each link once, with its number of documents, and gets back the sums
over the corpus; texts are not sent again.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.byte_bpe import PATTERN, SPACES
from zonecast.llm.tables import table, written
from zonecast.llm.token_pieces import BYTE_LETTERS, PRINTABLE

#: White space with the word after it. A carriage return may belong to a token of the word before it.
UNITS = regex.compile(f"[{SPACES}]*[^{SPACES}]+(?:\r[{SPACES}]*[^{SPACES}]*)*|[{SPACES}]+")
ACROSS_UNITS = regex.compile(f"[^{SPACES}][{SPACES}]")
#: Ends that one piece of a merge handles, and characters of the documents that share a chunk.
PIECE, CHUNK = 4096, 10_000_000
#: Links of a chunk that are written as one row.
LINK_ROWS = 20_000

CHUNK_ROWS = """chunk long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,
links binary, times binary, pairs array<bigint>, docs array<bigint>"""


def merge_path(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Where each piece of the merge of two ascending arrays starts in ``a`` and in ``b``; of equal values ``a`` goes first."""
    total = len(a) + len(b)
    diagonals = np.append(np.arange(0, total, piece), total)
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = np.zeros(len(low), bool)
        first[open_] = a[middle[open_]] <= b[(diagonals - middle - 1)[open_]]
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    return low, diagonals - low


def common_groups(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, given where the tokens of both sequences end.

    Each piece numbers its groups from zero by the ends that both sequences share. An
    end that is the last of one piece and the first of the next counts for the latter.
    """
    in_a, in_b, shared = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64), 0
    starts_a, starts_b = merge_path(a, b, piece)
    for a0, a1, b0, b1 in zip(starts_a, starts_a[1:], starts_b, starts_b[1:]):
        ends = np.intersect1d(a[max(a0 - 1, 0) : a1], b[b0:b1], assume_unique=True)
        in_a[a0:a1] = shared + np.searchsorted(ends, a[a0:a1])
        in_b[b0:b1] = shared + np.searchsorted(ends, b[b0:b1])
        shared += len(ends)
    return in_a, in_b


class ByteLevelTokens:
    """Ids and bytes of a byte-level vocabulary in a JSON file, with special tokens as plain text.

    The ids must follow the order of the merges, so that an id is also a rank.
    """

    def __init__(self, file: str):
        import tiktoken

        with open(file, encoding="utf-8") as source:
            model = json.load(source)["model"]
        letters = {chr(b): b for b in PRINTABLE} | {chr(x): b for b, x in BYTE_LETTERS.items()}
        self.pieces = [b""] * (max(model["vocab"].values()) + 1)
        for token, number in model["vocab"].items():
            if letters.keys() >= set(token):
                self.pieces[number] = bytes(map(letters.__getitem__, token))
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        ids = [model["vocab"][left + right] for left, right in merges]
        if ids != sorted(ids) or min(ids) < 256:
            raise ValueError("the ids of this vocabulary do not follow its merges")
        ranks = {piece: number for number, piece in enumerate(self.pieces) if piece}
        self.lengths = np.array(list(map(len, self.pieces)))
        self.coding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, units: list[str]) -> Iterable[list[int]]:
        """The ids of units, in order, in lists of any length. Units that end in a word are encoded in a row."""
        joined: list[str] = []
        for unit in units:
            joined.append(unit)
            if unit[-1].isspace():
                last = joined.pop()
                yield self.coding.encode_ordinary("".join(joined))
                yield self.coding.encode_ordinary(last)
                joined = []
        yield self.coding.encode_ordinary("".join(joined))


class PieceTokens:
    """Ids and bytes of a SentencePiece model whose tokens keep to a word and the white space before it."""

    def __init__(self, file: str):
        from sentencepiece import SentencePieceProcessor

        with open(file, "rb") as source:
            self.model = SentencePieceProcessor(model_proto=source.read())
        pieces = [self.model.id_to_piece(i).replace("▁", " ") for i in range(self.model.get_piece_size())]
        if any(ACROSS_UNITS.search(piece.replace("\r", "")) for piece in pieces):
            raise ValueError("this vocabulary has tokens that reach across white space")
        self.pieces = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.encode() for i, piece in enumerate(pieces)
        ]
        self.lengths = np.array(list(map(len, self.pieces)))

    def encode(self, units: list[str]) -> Iterable[list[int]]:
        """The ids of each unit."""
        # The model puts a space before a text. A letter ahead of the unit takes it and stays a token of its own.
        return [ids[1:] for ids in self.model.encode(["a" + unit for unit in units], num_threads=1)]


def _numbered(groups: np.ndarray, ids: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and count of the different ids of each group."""
    keys, counts = np.unique(groups * least + ids, return_counts=True)
    return keys // least, keys % least, counts


class Chunk:
    """Documents that are aligned together and later weighed together."""

    def __init__(self, a: ByteLevelTokens, b: PieceTokens):
        self.a, self.b = a, b
        #: Each id with a comma behind it, and with the mark that ends the first or second half of a group.
        self.marked = [f"{i}{x}" for side, end in ((a, "|"), (b, ";")) for i in range(len(side.pieces)) for x in (",", end)]
        self.known: dict[str, int] = {}
        self.texts: list[str] = []
        #: Tokens, groups and links of each unit; a unit that a tokenizer changes has none.
        self.figures: list[np.ndarray] = []
        self.sound: list[bool] = []
        self.pairs: list[np.ndarray] = []
        self.times: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []
        self.ids: list = []
        self.codes: list[np.ndarray] = []

    def add(self, ids: list, texts: list[str | None]) -> None:
        """Take further documents and align the units that are new."""
        found = [UNITS.findall(" " + text) if text else [] for text in texts]
        fresh = [unit for unit in dict.fromkeys(u for units in found for u in units) if unit not in self.known]
        self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh))))
        if fresh:
            self._align(fresh)
        self.ids += ids
        self.codes += [np.fromiter(map(self.known.__getitem__, units), np.int32, len(units)) for units in found]

    def _align(self, units: list[str]) -> None:
        data = [unit.encode() for unit in units]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        a = np.fromiter(chain.from_iterable(self.a.encode(units)), np.int64)
        of_a = np.searchsorted(np.cumsum(sizes), np.cumsum(self.a.lengths[a]))
        lists = self.b.encode(units)
        b = np.fromiter(chain.from_iterable(lists), np.int64)
        of_b = np.repeat(np.arange(len(units)), np.fromiter(map(len, lists), np.int64, len(lists)))
        sound = self._unchanged(data, sizes, b, of_b)
        self.sound += sound.tolist()
        a, of_a, b, of_b = a[sound[of_a]], of_a[sound[of_a]], b[sound[of_b]], of_b[sound[of_b]]
        in_a, in_b = common_groups(np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b]))
        n_a, n_b = np.bincount(in_a), np.bincount(in_b)
        # A group belongs to one unit, because both tokenizers end a token where a unit ends.
        owner = np.zeros(len(n_a), np.int64)
        owner[in_a] = of_a
        tokens = np.bincount(of_a, minlength=len(units)), np.bincount(of_b, minlength=len(units))
        links = np.bincount(owner, n_a * n_b, len(units)).astype(np.int64)
        self.figures.append(np.stack([*tokens, np.bincount(owner, minlength=len(units)), links], axis=1))
        self._write(a, b, in_a, in_b, np.cumsum(tokens[0] + tokens[1]).tolist())
        self._link(len(units), (a, b), (in_a, in_b), owner)

    def _unchanged(self, data: list[bytes], sizes: np.ndarray, ids: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Whether the second vocabulary's tokens of each unit hold its bytes."""
        sound = np.bincount(owner, self.b.lengths[ids], len(data)) == sizes
        found = b"".join(map(self.b.pieces.__getitem__, ids[sound[owner]].tolist()))
        differ = np.flatnonzero(np.frombuffer(found, np.uint8) != np.frombuffer(b"".join(compress(data, sound)), np.uint8))
        sound[np.flatnonzero(sound)[np.searchsorted(np.cumsum(sizes[sound]), differ, "right")]] = False
        return sound

    def _write(self, a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, ends: list[int]) -> None:
        """The groups of each unit as text, with a mark behind each token that tells what follows."""
        last_a, last_b = np.diff(in_a, append=-1) != 0, np.diff(in_b, append=-1) != 0
        codes = np.concatenate([2 * a + last_a, 2 * (b + len(self.a.pieces)) + last_b])
        order = np.argsort(np.concatenate([2 * in_a, 2 * in_b + 1]), kind="stable")
        marked = list(map(self.marked.__getitem__, codes[order].tolist()))
        self.texts += ["".join(marked[start:end]) for start, end in zip([0, *ends], ends)]

    def _link(self, units: int, flat: list[np.ndarray], groups: tuple[np.ndarray, np.ndarray], owner: np.ndarray) -> None:
        """The different links of each group, and how often each occurs there."""
        width = len(self.b.pieces)
        group_a, id_a, times_a = _numbered(groups[0], flat[0], len(self.a.pieces))
        group_b, id_b, times_b = _numbered(groups[1], flat[1], width)
        partners = np.bincount(group_b, minlength=len(owner))
        first = np.cumsum(partners) - partners
        repeats = partners[group_a]
        left = np.repeat(np.arange(len(group_a)), repeats)
        right = np.arange(len(left)) - np.repeat(np.cumsum(repeats) - repeats, repeats) + first[group_a[left]]
        self.pairs.append(id_a[left] * width + id_b[right])
        self.times.append(times_a[left] * times_b[right])
        self.sizes.append(np.bincount(owner[group_a[left]], minlength=units))

    def rows(self, number: int) -> Iterator[dict]:
        """The columns of a row for each document, then those of the links of all of them."""
        figures = np.concatenate(self.figures or [np.zeros((0, 4), np.int64)])
        sizes = np.concatenate(self.sizes or [np.zeros(0, np.int64)])
        starts = np.cumsum(sizes) - sizes
        pairs, index = np.unique(np.concatenate(self.pairs or [np.zeros(0, np.int64)]), return_inverse=True)
        times = np.concatenate(self.times or [np.zeros(0, np.int64)])
        sound = np.array(self.sound, bool)
        holding = np.zeros(len(pairs), np.int64)
        for name, codes in zip(self.ids, self.codes):
            if not sound[codes].all():
                codes = codes[:0]
            n_a, n_b, n_groups, n_links = figures[codes].sum(axis=0).tolist() if len(codes) else (0, 0, 0, 0)
            text = "".join(map(self.texts.__getitem__, codes.tolist()))[:-1]
            units, often = np.unique(codes, return_counts=True)
            repeats = sizes[units]
            at = np.arange(repeats.sum()) + np.repeat(starts[units] - (np.cumsum(repeats) - repeats), repeats)
            links, place = np.unique(index[at], return_inverse=True)
            weights = np.bincount(place, times[at] * np.repeat(often, repeats), len(links)).astype("<i8")
            holding[links] += 1
            yield {
                "chunk": number, "doc_id": name, "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links,
                "groups_sha256": hashlib.sha256(text.encode()).hexdigest() if len(codes) else "",
                "links": links.astype("<i4").tobytes(), "times": weights.tobytes(),
            }
        for at in range(0, len(pairs), LINK_ROWS):
            part = slice(at, at + LINK_ROWS)
            yield {"chunk": number, "pairs": pairs[part], "docs": holding[part]}


def aligned_chunks(docs: DataFrame, a_file: str, b_file: str, id_col: str, text_col: str) -> DataFrame:
    """A row for each document, with its links by number, and rows that list the links of each chunk in order."""
    context = docs.sparkSession.sparkContext
    for file in (a_file, b_file):
        context.addFile(file)
    names = [os.path.basename(file) for file in (a_file, b_file)]
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("body"))
    fields = CHUNK_ROWS.format(kind=texts.schema["doc_id"].dataType.simpleString())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ByteLevelTokens(SparkFiles.get(names[0])), PieceTokens(SparkFiles.get(names[1]))
        number = TaskContext.get().partitionId() << 32
        chunk, size = Chunk(*tokens), 0
        kind = None

        def finished() -> Iterator[pa.RecordBatch]:
            longs, rows = pa.int64(), []
            schema = pa.schema(
                [("chunk", longs), ("doc_id", kind), *((n, longs) for n in ("n_a", "n_b", "n_groups", "n_links")), ("groups_sha256", pa.string()),
                 ("links", pa.binary()), ("times", pa.binary()), ("pairs", pa.list_(longs)), ("docs", pa.list_(longs))]
            )
            for row in chunk.rows(number):
                rows.append(row)
                if len(rows) == 500 or "pairs" in row:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            kind = batch.column(0).type
            for at in range(0, batch.num_rows, 250):
                part = batch.slice(at, 250)
                bodies = part.column(1).to_pylist()
                chunk.add(part.column(0).to_pylist(), bodies)
                size += sum(len(x or "") for x in bodies)
                if size > CHUNK:
                    yield from finished()
                    chunk, size, number = Chunk(*tokens), 0, number + 1
        if chunk.ids:
            yield from finished()

    return texts.mapInArrow(align, fields)


def _weighed(docs: pa.Table, links: pa.Table) -> pa.Table:
    """The documents of a chunk with the sums over their links."""
    order = np.argsort(links["pair"].to_numpy())
    counts, best = links["n"].to_numpy()[order], links["highest"].to_numpy()[order]
    n_best, sums = [], []
    for numbers, times in zip(docs["links"], docs["times"]):
        at, often = np.frombuffer(numbers.as_py(), "<i4"), np.frombuffer(times.as_py(), "<i8")
        n_best.append(int(often[best[at]].sum()))
        sums.append(int((counts[at] * often).sum()))
    kept = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    return kept.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(sums, pa.int64())).append_column(
        "groups_sha256", docs["groups_sha256"]
    )


def token_alignment(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens, groups and links of every row under a byte-level and a SentencePiece vocabulary.

    Both encode the text with a space before it. ``n_best`` counts the links that more
    documents hold than any other link of the same first token, ties included, and
    ``count_sum`` adds up the documents of all links. ``groups_sha256`` is the digest of
    the ids, as in ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts that a
    tokenizer changes, have no tokens: their figures are zero and their digest is empty.
    Repeated rows and ids stay as they are, each row counting as a document; other
    columns are ignored.
    """
    chunks = written(aligned_chunks(docs, a_file, b_file, id_col, text_col), "token-chunks")
    width = _vocabulary_size(b_file)
    links = chunks.where("pairs is not null").select("chunk", F.explode(F.arrays_zip("pairs", "docs")).alias("x"))
    links = links.select("chunk", F.col("x.pairs").alias("pair"), F.col("x.docs").alias("docs"))
    counts = written(links.groupBy("pair").agg(F.sum("docs").alias("n")), "token-links")
    first = F.expr(f"pair div {width}")
    highest = counts.groupBy(first.alias("a")).agg(F.max("n").alias("most"))  # at most one row for each token
    weighed = counts.join(F.broadcast(highest), first == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("highest"))
    sent = links.select(F.col("chunk").alias("sender"), "pair").join(weighed, "pair")
    rows = chunks.where("links is not null").drop("pairs", "docs")
    kind = rows.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return rows.groupBy("chunk").cogroup(sent.groupBy("sender")).applyInArrow(_weighed, fields)


def _vocabulary_size(file: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=file).get_piece_size()


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of all documents under two vocabularies of the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    return token_alignment(table(spark, data_dir, "documents"), *files)
