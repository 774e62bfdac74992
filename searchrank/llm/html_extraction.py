"""Main-text extraction from HTML using per-host consensus on the article's DOM path.

Single-page extraction is unreliable when the article is short and its comments or teasers are long.
Pages on the same host share templates, so each page votes for the path of its best container, and
all pages are then extracted using the consensus paths. Only the votes are shuffled, unless the
consensus path table is too large to broadcast.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchrank.llm.frames import (
    Batches,
    ColumnBatch,
    join_lookup,
    map_batches,
    store,
    sanitize_text,
)
from searchrank.llm.html_outline import PageOutline
from searchrank.llm.text import chunks
from searchrank.operators.ordering import top_k

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of ``url``, or null if it has none."""
    return F.nullif(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit(""))


def _count_path_votes(batches: Batches) -> Iterator[ColumnBatch]:
    for batch in batches:
        votes, paths_by_id = Counter(), {}
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            best_node = PageOutline(html.as_py()).best()
            if best_node.score:
                votes[host, best_node.path_id] += 1
                paths_by_id[best_node.path_id] = (
                    paths_by_id.get(best_node.path_id) or best_node.path()
                )
        yield {
            "host": [host for host, _ in votes],
            "path_id": [path_id for _, path_id in votes],
            "path": [paths_by_id[path_id] for _, path_id in votes],
            "votes": list(votes.values()),
        }


def find_consensus_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Find each host's consensus article paths (generalised tag-class paths) in ``pages`` (url, html).

    A path needs at least ``min_votes`` and ``min_share`` of its host's votes, so a host can have
    several templates. Returns ``host``, ``path_id``, ``path``, ``votes`` and ``rank_no``, with ties
    broken by path. Pages with no host or no text are ignored, and duplicate rows each cast a vote.
    """
    host_pages = pages.select(
        extract_host("url").alias("host"), sanitize_text("html")
    ).dropna(subset="host")
    partial_votes = map_batches(
        host_pages,
        _count_path_votes,
        "host string, path_id long, path string, votes long",
    )
    votes = store(
        partial_votes.groupBy("host", "path_id", "path").agg(
            F.sum("votes").alias("votes")
        )
    )
    host_totals = votes.groupBy("host").agg(F.sum("votes").alias("total"))
    top_paths = top_k(votes, ["host"], [F.desc("votes"), "path"], int(1 / min_share))
    meets_threshold = F.col("votes") >= F.greatest(
        F.lit(min_votes), min_share * F.col("total")
    )
    return top_paths.join(host_totals, "host").filter(meets_threshold).drop("total")


def _extract_page(source: str, winners: Sequence[int] | None) -> tuple[str, str, bool]:
    outline = PageOutline(source)
    page_best = outline.best()
    # Every page has a body, so matching that path says nothing about the page's template.
    matched_nodes = filter(None, map(outline.best, winners or ()))
    consensus_nodes = [
        node for node in matched_nodes if node.parent or node is page_best
    ]
    article = max(consensus_nodes, key=lambda node: node.score > 0, default=page_best)
    return (
        outline.text_of(article) if article.score else "",
        article.path(),
        bool(consensus_nodes),
    )


def _extract_batches(batches: Batches) -> Iterator[ColumnBatch]:
    for batch in batches:
        for chunk in (batch[row_slice] for row_slice in chunks(batch["html"])):
            results = map(
                _extract_page, chunk["html"].to_pylist(), chunk["winners"].to_pylist()
            )
            extracted_columns = dict(
                zip(("text", "path", "by_consensus"), zip(*results))
            )
            yield {
                "page_id": chunk["page_id"],
                "url": chunk["url"],
                **extracted_columns,
            }


def extract_main_text(pages: DataFrame, consensus_paths: DataFrame) -> DataFrame:
    """Extract each page's main text as ``page_id``, ``url``, ``text``, ``path`` and ``by_consensus``.

    The article is the container at the highest-ranked of the host's ``consensus_paths`` that has
    text in the page. Pages with no matching path or no host fall back to their own best container.
    Boilerplate (menus, headers, footers, sidebars, notices, ads, forms and comments) is removed.
    HTML entities are decoded, whitespace within a block is collapsed to one space, and blocks are
    separated by a blank line. Null and boilerplate-only pages produce empty text.
    """
    ranked_path_ids = F.sort_array(F.collect_list(F.struct("rank_no", "path_id")))[
        "path_id"
    ]
    paths_by_host = store(
        consensus_paths.groupBy("host").agg(ranked_path_ids.alias("winners"))
    )
    host_pages = pages.select(
        "page_id", "url", extract_host("url").alias("host"), sanitize_text("html")
    )
    pages_with_paths = join_lookup(
        host_pages, paths_by_host, ["host"], "left", spread_by=["page_id"]
    )
    extracted_fields = StructType.fromDDL(
        "text string, path string, by_consensus boolean"
    )
    schema = StructType([*pages.select("page_id", "url").schema, *extracted_fields])
    return map_batches(pages_with_paths, _extract_batches, schema)
