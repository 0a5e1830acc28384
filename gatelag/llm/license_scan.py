"""License notice detection using conditional compression.

Sentences containing a license keyword form candidate blocks. Each distinct normalized block is compressed once per
template, using the template as a raw Zstandard dictionary. The templates that save the most bytes are then aligned
with the block word by word. A template matches if nearly all its words are present and no difference changes the
meaning. Blocks are deduplicated first, so even a notice found in a third of the corpus is evaluated only once.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.llm.license_templates import CATEGORIES, Template, standard_templates
from gatelag.sources.scratch import materialize

LICENSE_KEYWORD_PATTERN = r"(?i)licen[sc]|copyright|rights reserved|permission|redistribut|public domain|creative commons|gpl|cc[ -]by|cc0"
MAX_SENTENCE_CONTEXT_CHARS = 600
MAX_GAP_CHARS = 200
# A template is a candidate if it saves at least this fraction of the bytes it saves on its own text. In a long block
# the same words save only about half as much, because entropy coding has already compressed them.
MIN_COMPRESSION_GAIN = 0.2
MIN_COVERAGE = 0.85
MAX_INSERTION_WORDS = 12

# A difference in one of these words, or in a version number, changes or negates the license.
DECISIVE_WORDS = frozenset(
    "affero lesser nc nd never no non noncommercial noderivatives not sa sharealike".split()
)
# Stop words and list numbers that vary between copies of the same notice.
_FILLERS = re.compile(
    r"\b(?:the terms of|the|an?)\b|(?<!\S)\(?[1-4][.)](?=\s+(?:redistributions|neither)\b)"
)
_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
_SENTENCE_END = re.compile(r"(?<!\b[vV])[.!?]\s|\n\s*\n")
_LICENSE_KEYWORD = re.compile(LICENSE_KEYWORD_PATTERN)

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "category": pa.string(),
            "bytes_saved": pa.int32(),
            "coverage": pa.float64(),
            "differences": pa.list_(pa.string()),
        }
    )
)


class Match(NamedTuple):
    license: str
    category: str
    bytes_saved: int
    coverage: float
    differences: list[str]


def wording(text: str) -> list[str]:
    """Tokenize into lowercase words, dropping stop words and normalizing "licence" to "license" and "2.0" to "2"."""
    words = _WORD.findall(_FILLERS.sub(" ", text.lower().replace("licence", "license")))
    return [word.removesuffix(".0") for word in words]


def find_candidate_blocks(text: str) -> list[list[int]]:
    """Return the start and end offsets of sentences with a license keyword, merging spans across short gaps."""
    spans = []
    for keyword in _LICENSE_KEYWORD.finditer(text):
        min_start, max_end = max(0, keyword.start() - MAX_SENTENCE_CONTEXT_CHARS), min(
            len(text), keyword.end() + MAX_SENTENCE_CONTEXT_CHARS
        )
        start = max(
            (
                end.end()
                for end in _SENTENCE_END.finditer(text, min_start, keyword.start())
            ),
            default=min_start,
        )
        next_boundary = _SENTENCE_END.search(text, keyword.end(), max_end)
        end = next_boundary.start() + 1 if next_boundary else max_end
        if spans and start - spans[-1][1] <= MAX_GAP_CHARS:
            spans[-1][1] = end
        else:
            spans.append([start, end])
    return spans


def _is_decisive(words: Sequence[str]) -> bool:
    return any(
        word in DECISIVE_WORDS or re.fullmatch(r"v?\d(?:\.\d+)?", word)
        for word in words
    )


def align_template(
    template: list[str], block: list[str]
) -> tuple[slice, float, list[str]] | None:
    """Return the matching slice of `block`, the template coverage and the differences, or None if there is no match."""
    anchor = SequenceMatcher(None, block, template, autojunk=False).find_longest_match()
    margin = min(len(template), 2 * MAX_INSERTION_WORDS)
    offset = max(0, anchor.a - anchor.b - margin)
    window = block[offset : anchor.a - anchor.b + len(template) + margin]
    opcodes = SequenceMatcher(None, template, window, autojunk=False).get_opcodes()
    matched_spans = [(start, end) for op, _, _, start, end in opcodes if op == "equal"]
    coverage = sum(end - start for start, end in matched_spans) / len(template)
    if coverage < MIN_COVERAGE:
        return None
    match_start = matched_spans[0][0]
    match_end = matched_spans[-1][1]
    differences = []
    for op, template_start, template_end, start, end in opcodes:
        removed = template[template_start:template_end]
        added = window[max(start, match_start) : min(end, match_end)]
        if op != "equal" and (removed or added):
            if _is_decisive(removed + added) or len(added) > min(
                MAX_INSERTION_WORDS, len(template) // 2
            ):
                return None
            differences.append(f"{' '.join(removed)} -> {' '.join(added)}".strip())
    if {"not", "never"} & set(window[max(0, match_start - 2) : match_start]):
        return None
    return slice(offset + match_start, offset + match_end), coverage, differences


class LicenseMatcher:
    """Matches blocks using one compressor per template. Created once per task, as compressors are not serializable."""

    def __init__(self, templates: Sequence[Template]):
        self._plain = zstandard.ZstdCompressor(level=9)
        self._templates = []
        for template in templates:
            words = wording(template.wording)
            content = self._encode(words)
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            compressor = zstandard.ZstdCompressor(level=9, dict_data=dictionary)
            template_savings = len(self._plain.compress(content)) - len(
                compressor.compress(content)
            )
            self._templates.append(
                (
                    template,
                    words,
                    compressor,
                    max(1, MIN_COMPRESSION_GAIN * template_savings),
                )
            )

    @staticmethod
    def _encode(words: list[str]) -> bytes:
        """Encode words with trailing padding for short notices, as Zstandard starts no match in the last few bytes."""
        return f" {' '.join(words)} ".encode() + bytes(8)

    def rank(self, block: list[str]) -> list[tuple[int, Template, list[str]]]:
        """Return the candidate templates for `block`, in descending order of bytes saved."""
        content = self._encode(block)
        baseline_size = len(self._plain.compress(content))
        candidates = [
            (bytes_saved, template, words)
            for template, words, compressor, min_bytes_saved in self._templates
            if (bytes_saved := baseline_size - len(compressor.compress(content)))
            >= min_bytes_saved
        ]
        return sorted(
            candidates,
            key=lambda candidate: (-candidate[0], -len(candidate[2]), candidate[1]),
        )

    def matches(self, text: str) -> list[Match]:
        """Return one match per license in a normalized block, masking each match and re-ranking the remaining text."""
        block, matches_by_license = text.split(), {}
        while True:
            for bytes_saved, template, words in self.rank(block):
                if alignment := align_template(words, block):
                    span, coverage, differences = alignment
                    match = Match(
                        template.license,
                        template.category,
                        bytes_saved,
                        coverage,
                        differences,
                    )
                    matches_by_license.setdefault(template.license, match)
                    match_pattern = re.escape(" ".join(block[span]))
                    block = re.sub(
                        rf"(?<!\S){match_pattern}(?!\S)", "|", " ".join(block)
                    ).split()
                    break
            else:
                return list(matches_by_license.values())


def _extract_candidate_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "start": pa.int32(),
            "end": pa.int32(),
            "wording": pa.string(),
        }
    )
    for batch in batches:
        rows = [
            (doc_id, start, end, " ".join(wording(text[start:end])))
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            )
            for start, end in find_candidate_blocks(text)
        ]
        if rows:
            yield pa.record_batch(list(map(list, zip(*rows))), schema)


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None
) -> DataFrame:
    """Detect license notices, returning one row per block and matched license.

    The columns are `doc_id`, the block's `start` and `end` in code points, `license`, `category`, `bytes_saved`,
    `coverage` (the fraction of template words matched) and `differences`, each formatted as "template -> document".
    When templates tie on bytes saved, the longer one is tried first.

    Null or empty text yields no rows. Duplicate rows and rows with a null id are all reported. Texts are scanned in
    full regardless of length. Other columns are ignored, and empty input yields an empty DataFrame.
    """
    templates = standard_templates() if templates is None else list(templates)

    @F.arrow_udf(
        "array<struct<license string, category string, bytes_saved int, coverage double, differences array<string>>>"
    )
    def match_licenses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LicenseMatcher(templates)
        for batch in batches:
            yield pa.array(map(matcher.matches, batch.to_pylist()), _MATCHES_TYPE)

    candidate_docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("text").rlike(LICENSE_KEYWORD_PATTERN)
    )
    blocks = candidate_docs.mapInArrow(
        _extract_candidate_blocks, "doc_id long, start int, end int, wording string"
    )
    blocks = materialize(blocks.withColumn("digest", F.unhex(F.sha2("wording", 256))))
    block_matches = materialize(
        blocks.select("digest", "wording")
        .distinct()
        .select("digest", F.inline(match_licenses("wording")))
    )
    return blocks.drop("wording").join(block_matches, "digest").drop("digest")


def summarise_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None
) -> DataFrame:
    """Aggregate the results of `find_licenses` by `doc_id`, returning one row per input row.

    The columns are `doc_id`, the sorted `licenses`, the most restrictive `category` (null if none matched) and
    whether any notice was `reworded`. Rows with a null id have no licenses.
    """
    restrictiveness = F.array_position(F.lit(list(CATEGORIES)), F.col("category"))
    doc_summaries = (
        find_licenses(docs, templates)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.max_by("category", restrictiveness).alias("category"),
            F.bool_or(F.size("differences") > 0).alias("reworded"),
        )
    )
    return (
        docs.select("doc_id")
        .join(doc_summaries, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("licenses", F.array()).alias("licenses"),
            "category",
            F.coalesce("reworded", F.lit(False)).alias("reworded"),
        )
    )
