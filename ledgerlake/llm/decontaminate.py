"""Finding benchmark questions in documents, also where their numbers, names or units were changed.

A text becomes a *template*: numbers, names and units turn into typed
placeholders, other words stay. Windows of six template words are joined by
hash. A document holds an item if windows found close together cover enough of
the item's words, so a word added, lost or replaced costs little. Where few of
these words are literal, most slots have to be consistent, too: what stood in
the item for one value stands for one value in the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read, written
from ledgerlake.llm.words import Block, Words, blocks, sequence_hashes

WINDOW = 6
#: Words of a window that have to be literal.
LITERAL = 3
#: Share of an item's words that have to be found, and their least number.
FOUND, LEAST_WORDS = 0.6, 8
#: Words that a copy may have more or less than the item, or a quarter of the item's words if that is more.
DRIFT = 8
#: Share of literal words that proves a match whatever the slots hold; below it, the share of slots that have to agree.
PROOF, AGREE = 0.75, 0.6
#: Size of the filter that documents' windows pass before they are shuffled: always 1 MB.
FILTER_BITS = 1 << 23

UNITS = ("mm cm m km in ft yd mi mg g kg lb lbs oz t ml l s sec min h hr hrs ms hz khz mhz ghz v w kw a j n k b kb mb gb tb "
         "percent meter meters metre metres kilometer kilometers kilometre kilometres mile miles inch inches foot feet yard yards "
         "gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres gallon gallons second seconds minute minutes "
         "hour hours day days week weeks month months year years dollar dollars cent cents euro euros usd eur gbp").split()
NUMBER, NAME, UNIT = (np.uint64(x) for x in (11, 12, 13))

_letter = np.zeros(256, bool)
_letter[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_digit = np.zeros(256, bool)
_digit[48:58] = True
_stop = np.zeros(256, bool)
_stop[list(b".!?:\n")] = True
_unit_hashes = np.sort(np.concatenate([Words(b).hash for b in blocks(pa.array(UNITS))]))


class Template:
    """Template words: ``words`` (hashes), ``slot`` marks, ``values`` (hashes of what stood there), and the text's words [``start``, ``end``) behind each."""

    def __init__(self, words: np.ndarray, slot: np.ndarray, values: np.ndarray, start: np.ndarray, end: np.ndarray):
        self.words, self.slot, self.values, self.start, self.end = words.astype(np.uint64), slot, values, start, end

    def windows(self, bounds: np.ndarray) -> np.ndarray:
        """First words of all windows that lie within one text and hold enough literal words."""
        n = len(self.words) - WINDOW + 1
        if n <= 0:
            return np.zeros(0, np.int64)
        slots = np.r_[0, np.cumsum(self.slot)]
        text = np.searchsorted(bounds, self.start, "right")
        return np.flatnonzero((slots[WINDOW:] - slots[:-WINDOW] <= WINDOW - LITERAL) & (text[:n] == text[WINDOW - 1 :]))


def templates(block: Block) -> tuple[np.ndarray, list[tuple[Template, np.ndarray]]]:
    """The first word of each text of a block, and its templates with the first words of their windows.

    In one template, each run of capitalised words is one name. That includes
    the first word of a sentence, which may be a name or not. In the other one,
    names stay as they are, in small letters, for copies in other case; only its
    windows with names are listed, as the others are in both.
    """
    data = block.data
    kept = _letter[data]
    if len(data) > 2:  # 1,000.5 is one number
        kept[1:-1] |= ((data[1:-1] == 44) | (data[1:-1] == 46)) & _digit[data[:-2]] & _digit[data[2:]]
    words = Words(block, kept)
    bounds, n = words.bounds, len(words.hash)
    if not n:
        return bounds, []
    first = data[words.start]
    number = _digit[first]
    unit = np.r_[False, number[:-1]] & np.isin(words.hash, _unit_hashes)
    second = data[np.minimum(words.start + 1, len(data) - 1)]
    capital = (first >= 65) & (first <= 90) | (first == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    # A sentence starts with the text, or after a stop since the last word.
    stops = np.r_[0, np.cumsum(_stop[data])]
    opens = np.zeros(n, bool)
    opens[1:] = stops[words.start[1:]] > stops[words.end[:-1]]
    opens[bounds[:-1][bounds[:-1] < n]] = True
    name = capital & ~unit
    plain = np.select([number, unit], [NUMBER, UNIT], words.hash)
    every = np.arange(n)
    heads = np.flatnonzero(~(name & np.r_[False, name[:-1]] & ~opens))
    typed = Template(np.where(name, NAME, plain)[heads], (number | unit | name)[heads], np.add.reduceat(words.hash, heads), heads, np.r_[heads[1:], n])
    lower = Template(plain, number | unit, words.hash, every, every + 1)
    names, at = np.r_[0, np.cumsum(name)], lower.windows(bounds)
    return bounds, [(typed, typed.windows(bounds)), (lower, at[names[at + WINDOW] > names[at]])]


def _windows(bits: np.ndarray | None):
    """Rows of an (id, text) batch, one for each window; ``bits`` lets only some grams pass.

    ``at`` is the window's first word, ``words`` the number of words in any
    window of the text, ``literal`` and ``places`` the window's literal and all
    words, ``slot_at`` and ``slots`` the places and values of its slots.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for block in blocks(batch.column(1)):
                bounds, found = templates(block)
                edges = np.zeros(bounds[-1] + 1, np.int64)
                for template, at in found:
                    np.add.at(edges, template.start[at], 1)
                    np.add.at(edges, template.end[at + WINDOW - 1], -1)
                inside = np.r_[0, np.cumsum(np.cumsum(edges[:-1]) > 0)]
                # Texts of little but slots have few windows: half of their words count at least.
                count = np.maximum(np.diff(inside[bounds]), np.diff(bounds) // 2)
                for template, at in found:
                    grams = sequence_hashes(template.words, WINDOW)[at]
                    if bits is not None:
                        place = grams % np.uint64(FILTER_BITS)
                        hit = (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1
                        at, grams = at[hit], grams[hit]
                    text = np.searchsorted(bounds, template.start[at], "right") - 1
                    places, literal, slot_at, slots = [], [], [], []
                    for a, zero in zip(at.tolist(), bounds[text].tolist()):
                        slot, start = template.slot[a : a + WINDOW], template.start[a : a + WINDOW] - zero
                        places.append(np.arange(start[0], template.end[a + WINDOW - 1] - zero))
                        literal.append(start[~slot])
                        slot_at.append(start[slot])
                        slots.append(template.values[a : a + WINDOW][slot].view(np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(grams.view(np.int64)), ids.take(pa.array(text + block.first)), pa.array(template.start[at] - bounds[text]), pa.array(count[text]),
                         *(pa.array(x, pa.list_(pa.int64())) for x in (places, literal, slot_at, slots))], ["gram", "id", "at", "words", "places", "literal", "slot_at", "slots"])

    return run


_COLUMNS = "gram long, id long, at long, words long, places array<long>, literal array<long>, slot_at array<long>, slots array<long>"


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """A row for each document and item found in it: ids, ``share`` of the item's words found, ``changed`` if slots differ.

    Ids are integers. Null, empty and short texts (under eight words) hold and
    match nothing; items repeated in the benchmark are each reported; a
    document that holds an item several times counts once.
    """
    spark = docs.sparkSession
    items = written(benchmark.where(F.col(item_col).isNotNull()).select(F.col(item_col).cast("long"), item_text_col).mapInArrow(_windows(None), _COLUMNS), "benchmark_windows")
    place = F.pmod("gram", F.lit(FILTER_BITS))
    held = items.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(gram, {FILTER_BITS}) & 63 as int))")).alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS >> 6, np.uint64)
    bits[held["word"].to_numpy(np.int64)] = held["bits"].to_numpy(np.int64).view(np.uint64)
    shared = spark.sparkContext.broadcast(bits)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _windows(shared.value)(batches)

    hits = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), text_col).mapInArrow(search, _COLUMNS)
    # Shifts that differ by up to a step share one of two overlapping bands.
    band = F.floor((F.col("d.at") - F.col("i.at")) / F.greatest(F.lit(DRIFT), F.col("i.words") / 4))
    pairs = hits.select("gram", "id", "at", "slots").alias("d").join(items.alias("i"), "gram").select(
        F.col("d.id").alias("doc"), F.col("i.id").alias("item"), F.explode(F.array(band, band + 1)).alias("band"), "i.words", "i.places", "i.literal",
        F.arrays_zip(F.col("i.slot_at").alias("at"), F.col("i.slots").alias("i"), F.col("d.slots").alias("d")).alias("slots"))
    every = lambda column: F.array_distinct(F.flatten(F.collect_set(column))).alias(column)
    lined = pairs.groupBy("doc", "item", "band").agg(F.max("words").alias("words"), every("places"), every("literal"), every("slots"))
    values = F.array_distinct(F.transform("slots", lambda s: F.struct(s["i"], s["d"])))
    agree = F.size(F.array_distinct("slots.i")) >= AGREE * F.size(values)
    proven = F.size("literal") >= PROOF * F.size("places")
    same = F.array_distinct(F.filter("slots", lambda s: s["i"] == s["d"])["at"])
    found = (lined.where((F.size("places") >= F.greatest(F.lit(LEAST_WORDS), FOUND * F.col("words"))) & (proven | agree))
             .select("doc", "item", F.least(F.lit(1.0), F.size("places") / F.col("words")).alias("share"), (F.size(same) == F.size(F.array_distinct("slots.at"))).alias("same")))
    return (found.groupBy(F.col("doc").alias(id_col), F.col("item").alias("item_id")).agg(F.max(F.struct("share", "same")).alias("best"))
            .select(id_col, "item_id", "best.share", (~F.col("best.same")).alias("changed")))


def contaminated_documents(spark, root: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return contaminated(read(spark, root, "documents"), read(spark, root, "benchmark"))
