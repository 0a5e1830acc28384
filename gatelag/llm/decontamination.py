"""Benchmark contamination detection by template canonicalisation, using only DataFrame functions.

"Ann walks 3 km before Ann rests" and "Bob walks 12 miles before Bob rests" share the template
"<name> walks <number> <unit> before <name> rests". Every token window (n-gram) of every document is hashed verbatim
and as a template, then joined with the benchmark's windows. Windows that align with an item are checked for slot
consistency: had the second text ended "before Carl rests", it would be a different question.

Only windows that pass a fixed-size bitmap filter are shuffled, so the corpus itself is scanned once and not shuffled.
Documents that quote the same passages share a fingerprint, which is aligned with the items only once. For a prompt
that starts thousands of items and appears in a third of the corpus, the cost is thus O(items + documents) rather
than O(items * documents).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.functions.frames import broadcast_if_small, join_null_safe
from gatelag.llm.corpus import col_or_empty, exclude_documents
from gatelag.sources.scratch import materialize

NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"

# A token is a run of letters, a number with its separators, or one character of a script written without spaces.
_CJK_RANGES = r"぀-ヿ㐀-鿿"
TOKEN_PATTERN = (
    rf"[{_CJK_RANGES}]|[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]++|[0-9]++(?:[.,][0-9]++)*+"
)

# Numbers that are commonly spelled out, and units of length, mass, volume, time, speed, money and data.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()
UNIT_NAMES = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile gram kilogram ounce pound
    ton tonne milliliter liter millilitre litre pint gallon second minute hour day week month year cent dollar euro
    rupee degree watt volt byte
""".split()
UNIT_SYMBOLS = "mm cm km inch inches ft foot feet mg kg oz lb lbs ml mph kph yen usd eur gbp percent kb mb gb".split()
UNITS = [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *UNIT_SYMBOLS]

# Maximum number of 64-bit cells in the bitmap, regardless of benchmark size.
BITMAP_CELLS = 2**21


@dataclass(frozen=True)
class ContaminationRule:
    """A document leaks an item if matching windows cover `min_tokens` of the item's tokens, or `min_share` of them.

    Items shorter than `window` must match in full. Items shorter than `shortest_item` are ignored as too generic.

    Slots alone would match any table or heading, so a passage with substituted values needs `min_fixed_words`
    non-slot tokens, or one fewer if it covers the whole item.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.7
    shortest_item: int = 5
    min_fixed_words: int = 4


def _placeholder(token: Column, folded: Column) -> Column:
    """Return the token's placeholder, or the lowercased token if it has none. Any mixed-case word may be a name."""
    return (
        F.when((folded < ":") | folded.isin(NUMBER_WORDS), NUMBER)
        .when(folded.isin(UNITS), UNIT)
        .when((token != folded) & (token != F.upper(token)), NAME)
        .otherwise(folded)
    )


def canonicalise(texts: DataFrame, key: str) -> DataFrame:
    """Tokenize `text` and return `key` with two parallel arrays: the lowercased `tokens` and their `template`."""
    return (
        texts.select(
            key,
            F.regexp_extract_all(col_or_empty("text"), F.lit(TOKEN_PATTERN), 0).alias(
                "written"
            ),
        )
        .withColumn("tokens", F.transform("written", lambda token: F.lower(token)))
        .select(
            key,
            "tokens",
            F.zip_with("written", "tokens", _placeholder).alias("template"),
        )
    )


def _explode_windows(canonical: DataFrame, widths: list[int]) -> DataFrame:
    """Explode into one row per window, with its `start`, `width`, and the hashes `verbatim_key` and `template_key`."""

    def hash_window(array_col: str) -> Column:
        def hash_ngram(width: int) -> Column:
            return F.xxhash64(
                *(F.get(array_col, F.col("start") + offset) for offset in range(width))
            )

        return F.coalesce(
            *(F.when(F.col("width") == width, hash_ngram(width)) for width in widths)
        )

    return (
        canonical.withColumn("width", F.explode(F.lit(widths)))
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.size("tokens"))))
        .filter(F.col("start") + F.col("width") <= F.size("tokens"))
        .withColumns(
            {
                "verbatim_key": hash_window("tokens"),
                "template_key": hash_window("template"),
            }
        )
    )


def _slice_window(array_col: str) -> Column:
    return F.slice(array_col, F.col("start") + 1, F.col("width"))


def _explode_window_keys(windows: DataFrame) -> DataFrame:
    """Emit a row with each window's verbatim hash as `key`, and another with its template hash if that differs."""
    template_key = F.when(
        F.col("template_key") != F.col("verbatim_key"), F.col("template_key")
    )
    return windows.withColumn(
        "key", F.explode(F.array("verbatim_key", template_key))
    ).filter("key IS NOT NULL")


def _item_windows(items: DataFrame, widths: list[int]) -> DataFrame:
    """Build the benchmark's windows. `wordy` flags those with at most half slots; `blank` flags all-slot templates."""
    slots = F.filter(
        _slice_window("template"), lambda token: token.isin(NUMBER, UNIT, NAME)
    )
    windows = _explode_windows(items, widths).filter(
        F.col("width") == F.least(F.size("tokens"), F.lit(max(widths)))
    )
    return _explode_window_keys(windows).select(
        "key",
        "item_id",
        F.xxhash64("item_id", "tokens").alias("item"),
        F.size("tokens").alias("item_tokens"),
        F.col("start").alias("item_start"),
        _slice_window("tokens").alias("original"),
        _slice_window("template").alias("kind"),
        (F.size(slots) * 2 <= F.col("width")).alias("wordy"),
        (
            (F.size(slots) == F.col("width")) & (F.col("key") != F.col("verbatim_key"))
        ).alias("blank"),
    )


def _document_windows(
    docs: DataFrame, item_windows: DataFrame, widths: list[int]
) -> DataFrame:
    """Build the documents' windows, prefiltered by a bitmap of the benchmark's keys."""
    cell = F.pmod(F.shiftright("key", 6), F.lit(BITMAP_CELLS)).alias("cell")
    bit = F.expr("shiftleft(1L, int(key & 63))")
    bitmap = item_windows.groupBy(cell).agg(F.bit_or(bit).alias("bits"))
    windows = _explode_windows(
        canonicalise(docs.filter(F.col("doc_id").isNotNull()), "doc_id"), widths
    )
    return (
        _explode_window_keys(windows)
        .withColumn("cell", cell)
        .join(F.broadcast(bitmap), "cell")
        .filter(F.col("bits").bitwiseAND(bit) != 0)
        .select("doc_id", "key", "start", _slice_window("tokens").alias("found"))
    )


def _group_candidate_windows(windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Collect each document's matching `windows`, positioned relative to the first, and a fingerprint, `quotation`."""
    benchmark_keys = broadcast_if_small(
        item_windows.select("key").distinct(), item_windows
    )
    first_start = F.col("windows")[0]["start"]
    return (
        join_null_safe(windows, benchmark_keys, ["key"])
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "key", "found"))).alias(
                "windows"
            )
        )
        .withColumn(
            "windows",
            F.transform(
                "windows", lambda w: w.withField("start", w["start"] - first_start)
            ),
        )
        .withColumn("quotation", F.unhex(F.sha2(F.to_json("windows"), 256)))
    )


def _match_windows(candidate_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join candidate windows to item windows on `key`, adding the `offset` between their positions.

    Joining on all-slot (`blank`) keys would pair every sequence of numbers with every other. They are only looked up
    at offsets where another window already aligns with the item. No match is lost, as none has only all-slot windows.
    """
    anchors = candidate_windows.join(item_windows.filter(~F.col("blank")), "key")
    anchors = anchors.withColumn("offset", F.col("start") - F.col("item_start"))
    all_slot_windows = (
        anchors.select("quotation", "item", "offset")
        .distinct()
        .join(item_windows.filter("blank"), "item")
        .withColumn("start", F.col("item_start") + F.col("offset"))
    )
    return anchors.unionByName(
        all_slot_windows.join(candidate_windows, ["quotation", "start", "key"])
    )


def _align_matches(window_matches: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Compute the item's matched token positions (`places`) for each fingerprint, item and offset.

    Verbatim matches always count. Template matches count if together they contain enough fixed words and the slots
    are consistent: each value in the item maps to a single replacement, and distinct names stay distinct. Otherwise
    the check is retried on only the `wordy` and verbatim windows, so that changed data cannot hide a copied question.
    """
    tokens = window_matches.select(
        "quotation",
        "item",
        "item_id",
        "item_tokens",
        "item_start",
        "offset",
        "wordy",
        (F.col("original") == F.col("found")).alias("verbatim"),
        F.posexplode(F.arrays_zip("kind", "original", "found")).alias("step", "token"),
    )
    position = F.col("item_start") + F.col("step")
    is_slot = F.col("token.kind").isin(NUMBER, UNIT, NAME)

    def aggregate_match(window_filter: Column) -> Column:
        return F.struct(
            F.collect_set(F.when(window_filter, position)).alias("places"),
            F.size(F.collect_set(F.when(window_filter & ~is_slot, position))).alias(
                "fixed_words"
            ),
            F.collect_set(F.when(window_filter & is_slot, F.col("token"))).alias(
                "slots"
            ),
        )

    aligned = tokens.groupBy(
        "quotation", "item", "item_id", "item_tokens", "offset"
    ).agg(
        aggregate_match(F.lit(True)).alias("full_match"),
        aggregate_match(F.col("wordy") | F.col("verbatim")).alias("wordy_match"),
        F.collect_set(F.when(F.col("verbatim"), position)).alias("verbatim_places"),
    )

    def all_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    def valid_or_null(match: Column) -> Column:
        name_slots = F.filter(match["slots"], lambda slot: slot["kind"] == NAME)
        is_consistent = all_distinct(match["slots"]["original"]) & all_distinct(
            name_slots["found"]
        )
        covers_item = F.size(match["places"]) == F.col("item_tokens")
        return F.when(
            is_consistent
            & (match["fixed_words"] >= rule.min_fixed_words - covers_item.cast("int")),
            match,
        )

    validated = aligned.withColumn(
        "match",
        F.coalesce(
            valid_or_null(F.col("full_match")), valid_or_null(F.col("wordy_match"))
        ),
    )
    num_changed = F.array_size(
        F.filter("match.slots", lambda slot: slot["original"] != slot["found"])
    )
    return validated.withColumns(
        {
            "places": F.coalesce("match.places", "verbatim_places"),
            "changed_slots": F.zeroifnull(num_changed),
        }
    )


def _find_leaks_by_fingerprint(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, DataFrame]:
    """Return each candidate document's fingerprint (`quotation`), and one row per fingerprint and leaked item."""
    items = materialize(canonicalise(benchmark, "item_id")).filter(
        F.size("tokens") >= rule.shortest_item
    )
    widths = sorted(
        items.agg(F.collect_set(F.least(F.size("tokens"), F.lit(rule.window)))).first()[
            0
        ]
    )
    widths = widths or [rule.window]
    item_windows = materialize(_item_windows(items, widths))
    candidate_docs = materialize(
        _group_candidate_windows(
            _document_windows(docs, item_windows, widths), item_windows
        )
    )
    candidate_windows = candidate_docs.dropDuplicates(["quotation"]).select(
        "quotation", F.inline("windows")
    )
    matched_tokens = F.col("matched_tokens")
    leaks = (
        _align_matches(_match_windows(candidate_windows, item_windows), rule)
        .withColumn("place", F.explode("places"))
        .groupBy("quotation", "item", "item_id", "item_tokens")
        .agg(
            F.size(F.collect_set("place")).alias("matched_tokens"),
            F.max("changed_slots").alias("changed_slots"),
        )
        .filter(
            (matched_tokens >= rule.min_tokens)
            | (matched_tokens >= F.col("item_tokens") * rule.min_share)
        )
        .drop("item")
    )
    return candidate_docs.drop("windows"), leaks


def _expand_to_documents(
    doc_fingerprints: DataFrame, fingerprint_results: DataFrame
) -> DataFrame:
    return join_null_safe(doc_fingerprints, fingerprint_results, ["quotation"]).drop(
        "quotation"
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return `doc_id`, `item_id`, `item_tokens`, `matched_tokens` and `changed_slots` per document and leaked item.

    `benchmark` has `item_id` and `text`. Case, punctuation and whitespace are ignored. `changed_slots` counts the
    numbers, units and names that the document has replaced.

    Null or empty texts on either side never match, nor do documents with a null id. Items with a null id are
    still detected. Duplicate rows count once. Texts are never truncated, extra columns are ignored, and the
    result is empty if either input is.
    """
    doc_fingerprints, leaks = _find_leaks_by_fingerprint(docs, benchmark, rule)
    return _expand_to_documents(doc_fingerprints, leaks)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Aggregate the results of `find_leaks` for every input row.

    Returns `doc_id`, `contaminated`, `n_items`, the total `matched_tokens` across those items, and whether any of
    them was `reparameterised`.
    """
    doc_fingerprints, leaks = _find_leaks_by_fingerprint(docs, benchmark, rule)
    totals = leaks.groupBy("quotation").agg(
        F.count("*").alias("n_items"),
        F.sum("matched_tokens").alias("tokens"),
        F.max("changed_slots").alias("changed"),
    )
    return (
        docs.select("doc_id")
        .join(_expand_to_documents(doc_fingerprints, totals), "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            F.zeroifnull("tokens").alias("matched_tokens"),
            (F.zeroifnull("changed") > 0).alias("reparameterised"),
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving all columns."""
    doc_fingerprints, leaks = _find_leaks_by_fingerprint(docs, benchmark, rule)
    return exclude_documents(
        docs,
        _expand_to_documents(doc_fingerprints, leaks.select("quotation").distinct()),
    )
