"""Finding and removing benchmark passages in training documents, in built-in functions.

Words are runs of digits, letters and anything beyond ASCII, with A to Z in lower case. A *window*
is `window_words` consecutive words of a benchmark item, or all the words of a shorter item. Every
document word inside an occurrence of a window is *hit*.

The hashes of the windows are broadcast, and each position of each document is looked up among them
where the document lies, without a shuffle. Neighbouring positions share a first lookup, which rules
most of them out together. The few that match are then compared word for word.

In all functions here, null and empty texts have no words and are clean. Rows that are equal in id
and text get the same result, and an id may be null. An item without an `item_id` hits words but is
not listed. With an empty benchmark all documents are clean, and no documents give no rows.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm.columns import (
    doc_key,
    indices,
    pack_with_key,
    let,
    packed_row,
    unpack_struct,
    text_or_empty,
    remove_at_positions,
)
from dewline.llm.scratch import materialize_compact
from dewline.operators.lookup import Lookup
from dewline.sources.folders import materialize

WINDOW_WORDS = 10
# About 200 MB of broadcast. A benchmark with more windows is looked for in several scans.
WINDOWS_PER_SCAN = 2_000_000
# Long documents are scanned in overlapping segments, which keeps rows small.
SEGMENT_WORDS = 2048

# Listed one by one: Java finds single characters in a table, but tries ranges in turn.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_GAP = f"[{_SEPARATORS}]*"


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """For each row: `doc_id`, `n_words`, the positions of its `hit_words` and the `item_ids`."""
    counted = docs.select(
        doc_key(),
        F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("long").alias("n_words"),
    )
    return counted.join(
        find_contaminated_docs(docs, benchmark, window_words), "key", "left"
    ).select(
        "key.doc_id",
        "n_words",
        *(
            F.coalesce(name, F.array()).alias(name)
            for name in ("hit_words", "item_ids")
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """The rows of `docs`, with all their columns, in which no word is hit."""
    leaks = find_contaminated_docs(docs, benchmark, window_words)
    return unpack_struct(
        pack_with_key(docs).join(leaks, "key", "left_anti"), packed_row()
    )


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """`docs` with each hit word, and the separators after it, cut out of `text`."""
    text = packed_row()["text"].cast("string")
    pieces = F.regexp_extract_all(text, F.lit(_WORD + _GAP), 0)
    rest = F.array_join(remove_at_positions(pieces, F.col("hit_words")), "")
    cut = F.concat(F.regexp_extract(text, f"^{_GAP}", 0), rest)
    cleaned = F.when(F.col("hit_words").isNull(), text).otherwise(cut)
    marked = pack_with_key(docs).join(
        find_contaminated_docs(docs, benchmark, window_words), "key", "left"
    )
    return unpack_struct(marked, packed_row().withField("text", cleaned))


def find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """The `key`, the sorted `hit_words` and the sorted `item_ids` of each document with a hit."""
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    count, segments, shortest = windows.agg(
        F.count("*"),
        F.count_if(F.col("position") % SEGMENT_WORDS == 0),
        F.coalesce(F.min(F.size("words")), F.lit(window_words)),
    ).first()
    # The windows that start at so many positions in a row all hold half of the shortest one.
    stride = shortest // 2 + 1
    positions = _explode_word_windows(
        docs.select(doc_key(), "text"), "key", window_words + stride - 1, stride
    )
    phrases = windows.groupBy(F.array_join("words", " ").alias("phrase"))
    items = Lookup(
        materialize_compact(phrases.agg(F.collect_set("item_id").alias("item_ids"))),
        ["phrase"],
    )
    probes = count + segments * (stride - 1)
    scans = max(1, math.ceil(probes / WINDOWS_PER_SCAN))

    def scan(number: int) -> DataFrame:
        # The windows of a segment share their probes, so they are kept in one scan.
        sought = windows.filter(F.pmod("segment_hash", F.lit(scans)) == number)
        candidates = _hash_hits(positions, sought, shortest, stride)
        return materialize(items.join(candidates).drop("phrase"))

    hits = reduce(DataFrame.unionByName, map(scan, range(scans)))
    covered = F.transform(
        F.collect_set(F.struct("position", "length")),
        lambda hit: F.sequence(hit["position"], hit["position"] + hit["length"] - 1),
    )
    return (
        hits.withColumn("item_id", F.explode_outer("item_ids"))
        .groupBy("key")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(covered))).alias("hit_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def _hash_hits(
    positions: DataFrame, windows: DataFrame, shortest: int, stride: int
) -> DataFrame:
    """The `key`, `position`, `length` and `phrase` of the word runs that hash like a window.

    A row of `positions` stands for `stride` starts. Its *probe* is the words that a window holds at
    whichever of them it starts, and one lookup of it tells which lengths to try there. It may be a
    single common word, so the whole run's hash is looked up too before a row leaves its task.
    """

    def probe(start: Column | int) -> Column:
        return _case_insensitive_hash(
            F.slice("words", start, shortest - stride + 1)
        ).alias("probe")

    shift = F.col("shift")
    shifts = F.explode(indices(F.lit(stride)))
    shifted = windows.withColumn("shift", shifts)
    lengths = shifted.select(
        probe(shift + 1), F.size("words").alias("length")
    ).distinct()
    hashes = windows.select(_case_insensitive_hash("words").alias("hash")).distinct()
    phrase = F.translate(
        F.concat_ws(" ", "words"), string.ascii_uppercase, string.ascii_lowercase
    )
    return (
        positions.select("*", probe(stride))
        .join(F.broadcast(lengths), "probe")
        .withColumn("shift", shifts)
        .withColumn("words", F.slice("words", shift + 1, F.col("length")))
        .withColumn("hash", _case_insensitive_hash("words"))
        .join(F.broadcast(hashes), "hash", "left_semi")
        .select(
            "key",
            (F.col("position") + shift).alias("position"),
            F.size("words").alias("length"),
            phrase.alias("phrase"),
        )
    )


def _case_insensitive_hash(words: Column | str) -> Column:
    """A hash that is equal for equal runs of words, whatever the case of their A to Z.

    `lower` is far cheaper than `translate`, but folds other letters too, so it only finds
    candidates. The collation makes it independent of the machine's language.
    """
    return F.xxhash64(
        F.lower(F.collate(F.concat_ws(" ", words), "UNICODE")).cast("binary")
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """The `item_id`, `segment_hash`, `position` and lower-case `words` of every window."""
    is_window = (F.size("words") == window_words) | (F.col("position") == 0)
    lowered = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    items = benchmark.select("item_id", lowered.alias("text"))
    return _explode_word_windows(items, "item_id", window_words).filter(is_window)


def _explode_word_windows(
    rows: DataFrame, owner: str, length: int, stride: int = 1
) -> DataFrame:
    """Every `stride` words: the `owner`, `segment_hash`, `position` and next `length` `words`."""

    def segments(words: Column) -> Column:
        return F.transform(
            indices(F.ceil(F.size(words) / SEGMENT_WORDS).cast("int")),
            lambda at: F.slice(
                words, at * SEGMENT_WORDS + 1, SEGMENT_WORDS + length - 1
            ),
        )

    words = F.regexp_extract_all(text_or_empty(), F.lit(_WORD), 0)
    last_own_word = F.least(F.size("segment"), F.lit(SEGMENT_WORDS)) - 1
    return (
        rows.select(
            owner, F.posexplode(let(words, segments)).alias("number", "segment")
        )
        .withColumn("segment_hash", F.xxhash64("segment"))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), last_own_word, F.lit(stride)))
        )
        .select(
            owner,
            "segment_hash",
            (F.col("number") * SEGMENT_WORDS + F.col("offset")).alias("position"),
            F.slice("segment", F.col("offset") + 1, length).alias("words"),
        )
    )
