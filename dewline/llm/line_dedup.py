"""Removal of passages of several lines that repeat anywhere in the corpus, in built-in functions.

A chunk of a few lines begins at every line, and is known by a rolling hash over the hashes of its
lines. Chunks thus overlap and depend on no line around them: a repeated passage is covered by
repeated chunks from its first line to its last, wherever it stands, and their union is removed.
A passage may also overlap its earlier copy, so three or more equal lines in a row shrink to one.

Only hashes are shuffled to find the first occurrence of each chunk, and they are reduced before the
shuffle. Its bytes then go to the later occurrences, which are removed if they are the same. Those
of a very frequent chunk are dealt over many tasks (`hot_keys`).
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm.columns import (
    doc_key,
    pack_with_key,
    let,
    packed_row,
    unpack_struct,
    text_or_empty,
    remove_at_positions,
)
from dewline.llm.hot_keys import salted_join
from dewline.sources.folders import materialize

MIN_LINES = 2


def remove_duplicate_chunks(
    docs: DataFrame,
    window: int = 2,
    report: str | None = None,
    chunk_hash: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """`docs` with each chunk of lines removed from `text` if the same bytes came earlier.

    Earlier means in a document with a smaller id, or further up in the same one. Lines end at line
    feeds, and a chunk has `window` of them, but `MIN_LINES` at least. If `report` names a column,
    it is set to the removed line ranges, which neither overlap nor touch, counted from 0 with the
    end exclusive. `chunk_hash` is rolled over a chunk's lines and only proposes repeats: a
    collision can spare a chunk but never remove one.

    Every row and all other columns stay, even where no line is left. Null and empty texts, texts of
    one line and repeats of nothing but white space are unchanged. Rows that are equal in id and
    text count as one document and get the same result. Rows without an id come last. No rows give
    no rows.
    """
    if not 1 <= window <= 64:
        raise ValueError("window must be from 1 to 64")
    chunks = materialize(
        docs.select(
            doc_key(), F.inline(split_line_chunks(text_or_empty(), window, chunk_hash))
        )
    )
    place = F.struct("key", "span")
    firsts = materialize(
        chunks.groupBy("hash")
        .agg(F.min(place).alias("first"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .select("hash", "copies", "first.*")
    )

    rows = pack_with_key(docs)
    text = packed_row()["text"].cast("string")
    wanted = firsts.groupBy("key").agg(
        F.collect_list(F.struct("hash", "span")).alias("wanted")
    )
    originals = rows.join(wanted, "key").select(
        F.inline(let(_split_lines(text), _extract_requested_chunks))
    )
    suspects = (
        salted_join(chunks, originals, "hash", sizes=firsts)
        .filter(place != F.col("first"))
        .groupBy("key")
        .agg(F.collect_set(F.struct("span", "original")).alias("suspects"))
    )

    judged = rows.join(suspects, "key", "left").select(
        "packed",
        F.when(F.col("suspects").isNull(), F.array())
        .otherwise(let(_split_lines(text), _verify_duplicate_ranges))
        .alias("removed"),
    )
    kept = remove_at_positions(
        _split_lines(text), F.flatten(F.transform("removed", _line_indices))
    )
    cleaned = F.when(F.size("removed") > 0, F.array_join(kept, "\n")).otherwise(text)
    row = packed_row().withField("text", cleaned)
    return unpack_struct(
        judged, row.withField(f"`{report}`", F.col("removed")) if report else row
    )


def split_line_chunks(
    text: Column, window: int = 2, chunk_hash: Callable[[Column], Column] = F.xxhash64
) -> Column:
    """The `span` of lines and the `hash` of each chunk of a text."""
    size = max(window, MIN_LINES)

    def describe(code: Column, last: Column) -> Column:
        span = F.struct((last + 1 - size).alias("start"), (last + 1).alias("end"))
        return F.struct(span.alias("span"), code.alias("hash"))

    line_hashes = F.transform(
        _split_lines(text), lambda line: F.xxhash64(chunk_hash(line))
    )
    rolled = let(line_hashes, lambda hashes: _rolling_hashes(hashes, size))
    return F.filter(
        F.transform(rolled, describe), lambda chunk: chunk["span"]["start"] >= 0
    )


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """The cyclic polynomial hash of the `window` lines that end with each line."""

    def at_line(own: Column, line: Column) -> Column:
        def rotated(age: int) -> Column:
            older = F.zeroifnull(F.get(hashes, line - age))
            return F.shiftleft(older, age).bitwiseOR(
                F.shiftrightunsigned(older, 64 - age)
            )

        return reduce(
            lambda total, age: total.bitwiseXOR(rotated(age)), range(1, window), own
        )

    return F.transform(hashes, at_line)


def _extract_requested_chunks(lines: Column) -> Column:
    """The hash, place and bytes of each `wanted` chunk."""
    return F.transform(
        "wanted",
        lambda chunk: F.struct(
            chunk["hash"].alias("hash"),
            F.struct("key", chunk["span"].alias("span")).alias("first"),
            _chunk_text(lines, chunk["span"]).alias("original"),
        ),
    )


def _verify_duplicate_ranges(lines: Column) -> Column:
    """The ranges covered by those `suspects` that equal their originals, unless they are blank."""
    equal = F.filter(
        "suspects", lambda chunk: _chunk_text(lines, chunk["span"]) == chunk["original"]
    )
    united = let(
        F.sort_array(F.transform(equal, lambda chunk: chunk["span"])), _merge_spans
    )
    return F.filter(united, lambda span: _chunk_text(lines, span).rlike(r"\S"))


def _merge_spans(spans: Column) -> Column:
    """The union of sorted spans of one length, as ranges with gaps between them."""

    def gap_before(at: Column) -> Column:
        return F.coalesce(
            F.get(spans, at - 1)["end"] < F.get(spans, at)["start"], F.lit(True)
        )

    return F.zip_with(
        F.filter(spans, lambda _, at: gap_before(at)),
        F.filter(spans, lambda _, at: gap_before(at + 1)),
        lambda first, last: F.struct(
            first["start"].alias("start"), last["end"].alias("end")
        ),
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_indices(span: Column) -> Column:
    return F.sequence(span["start"], span["end"] - 1)


def _chunk_text(lines: Column, span: Column) -> Column:
    # Inside a lambda, `slice` would copy all lines for each chunk.
    return F.array_join(
        F.transform(_line_indices(span), lambda line: lines[line]), "\n"
    )
