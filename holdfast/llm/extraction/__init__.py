"""Main content extraction from web pages, using container paths learned per host.

Scoring a page in isolation fails when it has a short article and a long sidebar. Instead, each page
votes for the paths of its top-scoring containers. Spark aggregates the votes for each pair of paths
over the host's pages that contain both, and a page uses its top-scoring container unless another of
its paths has outvoted it. The same votes identify inline boilerplate (`inserts`): blocks inside the
article whose text repeats across many articles, such as notices and ads, regardless of class name.
"""

from collections.abc import Collection, Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.joins import join_large, join_skewed, look_up
from holdfast.llm import runtime
from holdfast.llm.extraction.layout import Layout, digest_of
from holdfast.llm.texts import Texts
from holdfast.sources.scratch import checkpoint

# Maximum vote weight for a page's second candidate container.
RUNNER_UP_WEIGHT = 0.5
# A block group is boilerplate if its texts appear in at least this many articles each, on average.
MIN_BOILERPLATE_REPEATS = 5
# Its article count must also reach this fraction of the enclosing container's votes.
MIN_BOILERPLATE_RATIO = 0.1

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_PATH_PAIR_KEYS = ["host", "path", "rival"]
_VOTER_KEYS = ["host", "path", "digest"]
_VOTES_TYPE = (
    "array<struct<path: long, tally: string, digest: long, weight: double, "
    "rival: long, box: string>>"
)
_ARROW_VOTE = pa.struct(
    {
        "path": pa.int64(),
        "tally": pa.string(),
        "digest": pa.int64(),
        "weight": pa.float64(),
        "rival": pa.int64(),
        "box": pa.string(),
    }
)


class PageVote(NamedTuple):
    """A page's contribution to a path pair's `votes` or a block group's `texts` or `articles`.

    Container paths are hashed. Votes with the same digest are deduplicated.
    """

    path: int
    tally: str
    digest: int
    weight: float
    rival: int | None = None
    box: str | None = None


def extract_host(url: Column | str) -> Column:
    """Return the lower-cased host of a URL, or null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def _compute_page_votes(html: str) -> list[PageVote]:
    """Compute a page's votes for its candidate containers and their block groups.

    Each candidate is paired with every path on the page; the self-pair tracks its total votes.
    Articles are identified by their first block, so edited copies count only once.
    """
    layout, votes = Layout(html), []
    candidates = layout.favourites()
    page_paths = set(map(digest_of, layout.paths.values()))
    for container, rank_weight in zip(candidates, (1.0, RUNNER_UP_WEIGHT)):
        path, text = digest_of(layout.paths[container]), layout.text_of([container])
        weight = rank_weight * layout.scores[container] / layout.scores[candidates[0]]
        digest, article_id = digest_of(text), digest_of(text.partition("\n")[0])
        votes += [
            PageVote(path, "votes", digest, weight, rival) for rival in page_paths
        ]
        for group in layout.boxes_in(container) if container else ():
            votes.append(PageVote(path, "texts", group.digest, 1.0, box=group.path))
            votes.append(
                PageVote(
                    path, "articles", article_id, float(group.are_minor), box=group.path
                )
            )
    return votes


def extract_main_text(
    html: str,
    wins: Iterable[tuple[int, int]] = (),
    boilerplate_paths: Collection[str] = (),
) -> str:
    """Extract the main text of a single page."""
    layout = Layout(html)
    return layout.text_of(layout.containers_after(wins), boilerplate_paths)


def _get_distinct_votes(pages: DataFrame) -> DataFrame:
    """Return each host's distinct votes. Duplicates are combined map-side, before the shuffle."""

    def compute_votes(batch: Texts) -> pa.Array:
        return pa.array(
            map(_compute_page_votes, batch.strings.to_pylist()), pa.list_(_ARROW_VOTE)
        )

    page_votes = runtime.map_text_batches(
        pages.sparkSession, compute_votes, _VOTES_TYPE, "html"
    )
    return checkpoint(
        pages.select(extract_host("url").alias("host"), F.inline_outer(page_votes))
        .filter("host IS NOT NULL AND path IS NOT NULL")
        .groupBy(*_PATH_PAIR_KEYS, "box", "tally", "digest")
        .agg(F.max("weight").cast("decimal(7, 6)").alias("weight"))
    )


def _find_winning_pairs(votes: DataFrame, opposing: DataFrame) -> DataFrame:
    """Return the pairs where a path's `votes` exceed its rival's votes `against` it."""
    totals = votes.groupBy(_PATH_PAIR_KEYS).agg(F.sum("weight").alias("votes"))
    return checkpoint(
        join_large(totals, opposing, _PATH_PAIR_KEYS, "left").filter(
            "votes > coalesce(against, 0)"
        )
    )


def _aggregate_wins_by_host(distinct_votes: DataFrame) -> DataFrame:
    """Collect each host's `wins`, keeping only those that can affect container selection."""
    votes = distinct_votes.filter("tally = 'votes' AND path != rival")
    opposing = (
        votes.selectExpr("host", "rival AS path", "path AS rival", "weight")
        .groupBy(_PATH_PAIR_KEYS)
        .agg(
            F.sum("weight").alias("against"), (F.max("weight") == 1).alias("overrules")
        )
    )
    losses = _find_winning_pairs(votes, opposing).selectExpr(
        "host", "rival AS path", "path AS rival"
    )
    outvoted = (
        join_skewed(votes, losses, _PATH_PAIR_KEYS).select(_VOTER_KEYS).distinct()
    )
    wins = _find_winning_pairs(
        join_large(votes, outvoted, _VOTER_KEYS, "left_anti"), opposing
    )

    # A page only needs wins that override its top container, and wins among the overriding paths.
    overrides = wins.filter("overrules")
    candidates = overrides.select("host", "path").distinct()
    candidate_wins = checkpoint(join_skewed(wins, candidates, ["host", "path"]))
    runoff_wins = join_skewed(
        candidate_wins, candidates.toDF("host", "rival"), ["host", "rival"]
    )
    ranked = F.sort_array(F.collect_set(F.struct("votes", "path", "rival")), asc=False)
    return overrides.unionByName(runoff_wins).groupBy("host").agg(ranked.alias("wins"))


def _find_boilerplate_by_host(votes: DataFrame) -> DataFrame:
    """Collect each host's boilerplate paths as `inserts`.

    A block group's frequency is relative to its own container, even if that container is rare.
    """

    def sum_weights(tally: str) -> Column:
        return F.sum(F.when(F.col("tally") == tally, F.col("weight"))).alias(tally)

    container_votes = (
        votes.filter("path = rival").groupBy("host", "path").agg(sum_weights("votes"))
    )
    repeated_blocks = (
        votes.filter(F.isnotnull("box"))
        .groupBy("host", "path", "box")
        .agg(sum_weights("texts"), sum_weights("articles"))
        .filter(F.col("articles") >= F.col("texts") * MIN_BOILERPLATE_REPEATS)
    )
    return (
        join_large(repeated_blocks, container_votes, ["host", "path"])
        .filter(F.col("articles") >= F.col("votes") * MIN_BOILERPLATE_RATIO)
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("box")).alias("inserts"))
    )


def learn_host_paths(pages: DataFrame) -> DataFrame:
    """Return each `host` with its pairwise `wins`, most votes first, and boilerplate `inserts`.

    Two paths are compared only on pages that contain both, so a host may have any number of
    templates, including rare ones. Only votes from pages where a path is not outvoted count towards
    its wins, which rules out sidebars. Ties are not wins. Votes are deduplicated by path and text,
    so neither a site-wide notice nor duplicate pages can dominate. Empty lists are null, and hosts
    with neither `wins` nor `inserts` are omitted.
    """
    votes = _get_distinct_votes(pages)
    return join_large(
        _aggregate_wins_by_host(votes), _find_boilerplate_by_host(votes), "host", "full"
    )


def extract(pages: DataFrame, host_paths: DataFrame) -> DataFrame:
    """Add `text`, the main content extracted from the full `html`, and its length `n_chars`.

    `host_paths` is the output of `learn_host_paths`. HTML entities are decoded, whitespace within a
    block is collapsed, and blocks are separated by a blank line. A page uses its top-scoring
    container unless another of its paths has outvoted it. Null `html` and pages without main
    content yield an empty string. All input rows are preserved.
    """

    def extract_page(html: str, paths: str, rivals: str, boilerplate_paths: str) -> str:
        wins = zip(map(int, paths.split()), map(int, rivals.split()))
        return extract_main_text(html, wins, set(boilerplate_paths.split()))

    def extract_batch(*columns: Texts) -> pa.Array:
        texts = map(extract_page, *(column.strings.to_pylist() for column in columns))
        return pa.array(list(texts), pa.string())

    names = ("host", "paths", "rivals", "inserts")
    key, *path_cols = (runtime.unique_column_name(pages, name) for name in names)
    arrays = (
        F.col(name).cast("array<string>")
        for name in ("wins.path", "wins.rival", "inserts")
    )
    lookup = host_paths.select("host", *(F.array_join(array, " ") for array in arrays))
    keyed = pages.withColumn(key, extract_host("url"))
    lookup = checkpoint(lookup.toDF(key, *path_cols))
    text = runtime.map_text_batches(
        pages.sparkSession, extract_batch, "string", "html", *path_cols
    )
    extracted = (
        look_up(keyed, lookup, key).withColumn("text", text).drop(key, *path_cols)
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
