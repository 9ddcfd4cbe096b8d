"""BPE encoding and decoding of whole documents, long texts by tree concatenation.

A text of up to ``block_chars`` characters is encoded where it lies. A longer one is cut into
blocks wherever the count falls, even within a word; Spark deals the blocks out, so one huge
document keeps many tasks busy, and each is encoded on its own. Neighbouring results are then
joined pair by pair, as in a tree. Only tokens near a cut can be wrong: a window of text around
it is encoded anew and grows until its first tokens repeat those of the left side and some of
its later ones repeat those of the right side. From a shared token on, both sides go on alike,
so the joined ids are exactly those of the whole text.

Blocks are encoded a few at a time. Each token of a long text takes eight bytes while its blocks
are joined, so that a text of 50 MB needs a few hundred MB in one task.

Null and empty texts have no tokens. Rows are treated one by one: repeated rows and repeated or
null ids give as many rows as there were.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.llm.words import WordEncoder, default_tokenizer, load_tokenizer, slices

AGREEING_TOKENS = 8


@dataclass
class Piece:
    """Tokens of one stretch of a text; ``spans`` holds id and first character of each."""

    start: int
    end: int
    spans: np.ndarray


def encode_piece(tokenizer, text: str, start: int) -> Piece:
    found = tokenizer.encode(text, add_special_tokens=False)
    spans = np.empty((len(found.ids), 2), np.int32)
    if len(spans):
        spans[:, 0] = found.ids
        spans[:, 1] = [first + start for first, _ in found.offsets]
    return Piece(start, start + len(text), spans)


def join_pieces(tokenizer, text: str, left: Piece, right: Piece, agree: int = AGREEING_TOKENS) -> Piece:
    """Tokens of two neighbouring stretches as one encoding of both together."""
    a, b, reach = left.spans, right.spans, 4 * agree
    while True:
        first, last = max(0, len(a) - reach), min(len(b), reach)
        begin = a[first, 1] if first else left.start
        stop = b[last, 1] if last < len(b) else right.end
        window = encode_piece(tokenizer, text[begin:stop], int(begin)).spans
        if first == 0 or np.array_equal(window[:agree], a[first : first + agree]):
            if last == len(b):
                return Piece(left.start, right.end, np.concatenate([a[:first], window]))
            for i in range(last - agree + 1):
                j = int(np.searchsorted(window[:, 1], b[i, 1]))
                if np.array_equal(window[j : j + agree], b[i : i + agree]):
                    return Piece(left.start, right.end, np.concatenate([a[:first], window[:j], b[i:]]))
        reach *= 2


def join_tree(tokenizer, text: str, pieces: list[Piece]) -> np.ndarray:
    """Ids of the whole text from those of its blocks, joined in pairs level by level."""
    while len(pieces) > 1:
        pairs = [join_pieces(tokenizer, text, *pieces[i : i + 2]) for i in range(0, len(pieces) - 1, 2)]
        pieces = pairs + pieces[len(pairs) * 2 :]
    return pieces[0].spans[:, 0]


def join_run(tokenizer, blocks: list[tuple[str, np.ndarray]]) -> np.ndarray:
    """Ids of one unsplit stretch from its blocks, each with the spans it has on its own."""
    pieces, at = [], 0
    for text, spans in blocks:
        pieces.append(Piece(at, at + len(text), spans + np.array([0, at], np.int32)))
        at += len(text)
    return join_tree(tokenizer, "".join(text for text, _ in blocks), pieces)


class Decoder:
    """Turns lists of ids into the text that the tokenizers library gives back, special tokens
    kept. Without a decoder in the tokenizer that is its tokens joined by blanks."""

    def __init__(self, path: str):
        self.model = load_tokenizer(path)
        size = 0 if self.model.decoder else self.model.get_vocab_size(with_added_tokens=True)
        self.names = pa.array([self.model.id_to_token(i) or "" for i in range(size)], pa.string())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        if self.model.decoder:
            return pa.array(self.model.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
        return pc.binary_join(pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), self.names.take(ids.flatten())), " ")


def encode_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    block_chars: int = 32_768,
    decode: bool = False,
) -> DataFrame:
    """Ids of every text: the id column and ``token_ids`` (array<int>), one row for each row.

    With ``decode`` there is also ``decoded``, the text that the ids give back.
    """
    path = tokenizer or default_tokenizer()
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    id_type = rows.schema["_id"].dataType.simpleString()
    fields = f"_id {id_type}, token_ids array<int>" + ", decoded string" * decode
    long = F.length("_text") > block_chars

    def coded(ids_of: pa.Array, lists: pa.ListArray, decoder: Decoder | None) -> pa.RecordBatch:
        columns = {"_id": ids_of, "token_ids": lists}
        return pa.RecordBatch.from_pydict(columns | {"decoded": decoder.decode(lists)} if decoder else columns)

    def encode_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = WordEncoder(path), Decoder(path) if decode else None
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                ids, ends = encoder.encode(batch.column(1).slice(start, stop - start))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
                yield coded(batch.column(0).slice(start, stop - start), lists, decoder)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(path)
        for batch in batches:
            for at in range(0, len(batch), 8):
                some = batch.slice(at, 8)
                spans = [
                    encode_piece(encoder.tokenizer, text, 0).spans.ravel() if unsplit else encoder.encode(pa.array([text]))[0].astype(np.int32)
                    for text, unsplit in zip(some["block"].to_pylist(), some["unsplit"].to_pylist(), strict=True)
                ]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(spans, pa.list_(pa.int32()))], [*some.schema.names, "spans"])

    def join_blocks(blocks: pa.Table) -> pa.Table:
        blocks, runs = blocks.sort_by("pos"), []
        for text, joins, unsplit, spans in zip(*(blocks[c] for c in ("block", "joins", "unsplit", "spans")), strict=True):
            if not unsplit.as_py():
                runs.append(spans.values.to_numpy())
                continue
            if not joins.as_py():
                runs.append([])
            runs[-1].append((text.as_py(), spans.values.to_numpy().reshape(-1, 2)))
        ids = np.concatenate([run if isinstance(run, np.ndarray) else join_run(load_tokenizer(path), run) for run in runs])
        lists = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.array(ids))
        return pa.Table.from_batches([coded(blocks["_id"].slice(0, 1).combine_chunks(), lists, Decoder(path) if decode else None)])

    blank, always = r"[\x20\x09-\x0D]", F.lit(not WordEncoder(path).splits)
    cut = F.regexp_extract_all("_text", F.lit(f"(?s).{{1,{block_chars}}}(?={blank}|\\z)|.{{1,{block_chars}}}"), F.lit(0))
    joined_before = F.transform("cut", lambda block, i: (i > 0) & (always | ~block.rlike(f"^{blank}")))
    blocks = (
        rows.where(long)
        .select("_id", F.monotonically_increasing_id().alias("row"), cut.alias("cut"))
        .select("_id", "row", "cut", joined_before.alias("joined"))
        .select("_id", "row", "joined", F.posexplode("cut").alias("pos", "block"))
        .select("_id", "row", "pos", "block", F.col("joined")[F.col("pos")].alias("joins"), F.coalesce(F.get("joined", F.col("pos") + 1), F.lit(False)).alias("next"))
        .select("_id", "row", "pos", "block", "joins", (F.col("joins") | F.col("next")).alias("unsplit"))
        .repartition("row", "pos")
        .mapInArrow(encode_blocks, f"_id {id_type}, row long, pos int, block string, joins boolean, unsplit boolean, spans array<int>")
    )
    joined = blocks.groupBy("row").applyInArrow(join_blocks, fields)
    return rows.where(~long).mapInArrow(encode_short, fields).unionByName(joined).withColumnRenamed("_id", id_col)


def decode_ids(encoded: DataFrame, ids_col: str = "token_ids", tokenizer: str | None = None) -> DataFrame:
    """Adds ``decoded``, the text of the ids, to stored rows of ids."""
    path = tokenizer or default_tokenizer()
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    at = encoded.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(path)
        for batch in batches:
            for row in range(0, len(batch), 1024):
                some = batch.slice(row, 1024)
                yield pa.RecordBatch.from_arrays([*some.columns, decoder.decode(some.column(at))], [*some.schema.names, "decoded"])

    return encoded.mapInArrow(decode, f"{fields}, decoded string")


def sha256_of_ids(ids: str | Column) -> Column:
    """Lowercase hex digest of decimal ids joined by one blank."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>") if isinstance(ids, str) else ids, " "), 256)
