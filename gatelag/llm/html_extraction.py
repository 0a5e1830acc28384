"""Main text extraction from web pages, using per-host consensus on the container path.

When a page is scored in isolation, a long comment thread or sidebar can outscore a short article. However, a site
uses the same article location across pages. Each page therefore scores its containers and votes for the path of the
best one, such as `body>div.page>div.post-*`. Spark aggregates the votes per host, and a second pass extracts text
using the winning paths. Voting shuffles only paths and uses partial aggregation, so large hosts do not cause skew.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gatelag.functions.frames import broadcast_if_small
from gatelag.llm.corpus import materialize_lookup, col_or_empty
from gatelag.llm.html_page import Page
from gatelag.sources.scratch import Scratch

MIN_VOTES = 2
MIN_BOILERPLATE_PAGES = 5
PATHS_PER_HOST = 32

_VOTE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "page": pa.int64(),
        "path": pa.string(),
        "best": pa.bool_(),
        "digest": pa.int64(),
        "page_digest": pa.int64(),
    }
)


def extract_host(url: Column) -> Column:
    """Return the lowercase hostname of a URL, or an empty string if it has none."""
    return F.lower(
        F.regexp_extract(
            url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
        )
    )


def _generate_path_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for host, page_key, markup in zip(
            *(batch[name].to_pylist() for name in ("host", "page", "html"))
        ):
            page = Page(markup)
            best, digests = page.best(), page.digests()
            page_digest = digests[page.containers[0].path] if best.prose else None
            rows += [
                (host, page_key, path, path == best.path, digest, page_digest)
                for path, digest in digests.items()
            ]
        if rows:
            yield pa.record_batch(list(map(list, zip(*rows))), _VOTE_SCHEMA)


def _rank_consensus_paths(votes: DataFrame) -> DataFrame:
    """Return each host's winning and boilerplate (`fixed`) paths, ranked by most votes, most pages, then path.

    A path wins if a majority of the pages containing it voted for it, which allows several layouts per host. A path
    is boilerplate if all its text is identical across otherwise different pages. Pages without prose are excluded.
    """
    path_stats = (
        votes.where(F.col("page_digest").isNotNull())
        .groupBy("host", "path")
        .agg(
            F.count("*").alias("pages"),
            F.count_if("best").alias("votes"),
            ((F.min("digest") == F.max("digest")) & (F.min("digest") != 0)).alias(
                "same_text"
            ),
            (F.min("page_digest") != F.max("page_digest")).alias("pages_differ"),
        )
    )
    is_boilerplate = (
        F.col("same_text")
        & F.col("pages_differ")
        & (F.col("pages") >= MIN_BOILERPLATE_PAGES)
    )
    is_winner = (F.col("votes") >= MIN_VOTES) & (F.col("votes") * 2 > F.col("pages"))
    rank = F.struct(
        (-F.col("votes")).alias("votes"), (-F.col("pages")).alias("pages"), "path"
    )
    return path_stats.where(is_boilerplate | is_winner).select(
        "host", "path", is_boilerplate.alias("fixed"), rank.alias("rank")
    )


def _build_path_lookup(
    ranked_paths: DataFrame, key: list[str], output_col: str
) -> DataFrame:
    """Build a lookup table on `key`, with the consensus paths sorted by rank in `output_col`."""
    return materialize_lookup(
        ranked_paths.groupBy(*key).agg(
            F.sort_array(F.collect_set(F.struct("rank", "fixed"))).alias(output_col)
        )
    )


def _with_paths(pages: DataFrame, paths_per_host: int) -> DataFrame:
    """Add the `winning` and boilerplate (`fixed`) paths that may apply to each page.

    A host's top-ranked paths are joined to all its pages as one short array. The remaining paths are joined only to
    the pages that contain them, so array sizes stay bounded regardless of how many pages or layouts a host has.
    """
    pages_with_host = pages.where(F.col("host") != "").select("host", "page", "html")
    row_num = F.row_number().over(Window.partitionBy("host", "fixed").orderBy("rank"))
    with Scratch(pages.sparkSession) as scratch:
        votes = scratch.keep(
            pages_with_host.mapInArrow(
                _generate_path_votes, from_arrow_schema(_VOTE_SCHEMA)
            )
        )
        ranked_paths = scratch.keep(_rank_consensus_paths(votes))
        top_paths = ranked_paths.withColumn("place", row_num).where(
            F.col("place") <= paths_per_host
        )
        remaining_paths = broadcast_if_small(
            ranked_paths.join(top_paths, ["host", "path"], "left_anti"), ranked_paths
        )
        host_lookup = _build_path_lookup(top_paths, ["host"], "leading")
        page_lookup = _build_path_lookup(
            votes.join(remaining_paths, ["host", "path"]), ["host", "page"], "further"
        )
    paths = F.flatten(F.array_compact(F.array("leading", "further")))
    joined = pages.join(host_lookup, "host", "left").join(
        page_lookup, ["host", "page"], "left"
    )
    return joined.select(
        *pages.columns,
        F.filter(paths, lambda path: ~path["fixed"])["rank"]["path"].alias("winning"),
        F.filter(paths, lambda path: path["fixed"])["rank"]["path"].alias("fixed"),
    )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, paths, by_consensus = [], [], []
        for markup, winning_paths, boilerplate_paths in zip(
            *(batch[name].to_pylist() for name in ("html", "winning", "fixed"))
        ):
            page = Page(markup)
            consensus_container = page.choose(winning_paths)
            container = consensus_container or page.best()
            texts.append(page.text(container, frozenset(boilerplate_paths)))
            paths.append(container.path)
            by_consensus.append(consensus_container is not None)
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": pa.array(texts, pa.string()),
                "path": pa.array(paths, pa.string()),
                "by_consensus": pa.array(by_consensus, pa.bool_()),
            }
        )


def extract_main_text(
    pages: DataFrame, paths_per_host: int = PATHS_PER_HOST
) -> DataFrame:
    """Extract the main text of each page.

    Returns one row per input row with `page_id`, `url`, `text`, the container `path` and a `by_consensus` flag.
    The text holds the article's blocks in document order, with character references decoded and ASCII whitespace
    collapsed. Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed.
    `paths_per_host` only controls how paths are joined to pages and never affects the result.

    Null or empty HTML yields empty text. A page with no host, or with none of its host's winning paths, falls back
    to its own scores, with ties going to the first container. Duplicate rows each vote and are all returned, and
    `page_id` may be null. Pages are parsed in full regardless of length or depth. Other columns are ignored, and
    empty input yields an empty DataFrame.
    """
    keyed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        "html",
        extract_host(col_or_empty("url")).alias("host"),
        # Hash collisions are harmless: the affected pages only receive extra candidate paths from their host.
        F.xxhash64("html").alias("page"),
    )
    pages_with_paths = _with_paths(keyed_pages, paths_per_host).drop("host", "page")
    return pages_with_paths.mapInArrow(
        _extract_text_batches,
        "page_id long, url string, text string, path string, by_consensus boolean",
    )
