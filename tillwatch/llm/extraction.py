"""Extract the main text of web pages with a conditional random field (CRF) over each page's DOM tree.

A node is labelled positive if it contains any article text. Parent-child potentials propagate evidence through the
tree, so a two-word line in the article is kept while a long sidebar paragraph is dropped. Each page is processed in
the task that reads it, with no shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from itertools import accumulate, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tillwatch.llm.arrays import limit_arrow_batches, counts_to_offsets, chunk_texts
from tillwatch.llm.dom import TEXT, Page, parse
from tillwatch.llm.layouts import SyntheticPage
from tillwatch.llm.page_features import NODE_KINDS, build_forest
from tillwatch.llm.training import bounded_sample, collect_within_budget
from tillwatch.llm.tree_field import Forest, TreeCRF, fit_tree_crf
from tillwatch.session import checkpoint_to_parquet

_BODY_TEXT_TAGS = frozenset(
    [TEXT, *"blockquote h1 h2 h3 h4 h5 h6 li ol p pre ul".split()]
)
_MIN_MARGINAL = 0.002
_TREE_COLUMNS = ("parents", "depths", "kinds", "feature_counts", "features", "states")


def pseudo_label_pages(
    pages: DataFrame, max_pages: int = 200, layouts: int = 3000
) -> DataFrame:
    """Generate training examples (`html`, `main_text`) from an unlabelled crawl.

    Samples at most `max_pages` pages and labels those with unambiguous markup: a single article element containing
    a headline and only body text. Words from all sampled pages are also used to generate about `layouts` synthetic
    pages with known main text.
    """
    sample = bounded_sample(pages.select(_sanitize_utf8("html")), "html", max_pages)
    layouts_per_page = math.ceil(layouts / max(1, min(max_pages, pages.count())))

    def generate_examples(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for page_index, row in enumerate(rows):
            page = parse(row["html"])
            if words := " ".join(node.text for node in page.nodes).split():
                synthetic = [
                    SyntheticPage(words, page_index * layouts_per_page + i)
                    for i in range(layouts_per_page)
                ]
                examples = [(layout.html, layout.main_text) for layout in synthetic] + [
                    (row["html"], _extract_text_from_markup(page))
                ]
                yield pa.record_batch(
                    [pa.array(column, pa.string()) for column in zip(*examples)],
                    ["html", "main_text"],
                )

    return checkpoint_to_parquet(
        sample.mapInArrow(generate_examples, "html STRING, main_text STRING").dropna()
    )


def fit_extractor(
    labelled: DataFrame, max_pages: int = 5000, max_features: int = 4_000_000
) -> TreeCRF:
    """Train the extractor on pages with `html` and `main_text` (one block per line).

    Training uses at most `max_pages` pages, further capped at `max_features` node features in total. Rows with a null
    in either column are ignored. With no training pages, the model keeps every block.
    """

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in chunk_texts(batch["html"])
        ):
            trees = []
            for row in rows.to_pylist():
                page = parse(row["html"])
                states = _label_nodes(page, row["main_text"])
                trees.append(
                    {
                        "draw": row["draw"],
                        **vars(build_forest([page])),
                        "states": states,
                    }
                )
            yield pa.RecordBatch.from_pylist(trees)

    schema = "draw BIGINT, " + ", ".join(
        f"{name} ARRAY<BIGINT>" for name in _TREE_COLUMNS
    )
    sampled_pages = bounded_sample(
        labelled.select(_sanitize_utf8("html"), _sanitize_utf8("main_text")).dropna(),
        "html",
        max_pages,
    )
    trees = sampled_pages.mapInArrow(featurize_batches, schema)
    sample = collect_within_budget(trees, F.size("features"), max_features)
    parents, *forest_arrays, states = (
        sample[name].combine_chunks().flatten().to_numpy() for name in _TREE_COLUMNS
    )
    roots = np.maximum.accumulate(np.where(parents < 0, np.arange(len(parents)), 0))
    return fit_tree_crf(
        Forest(np.where(parents < 0, -1, roots + parents), *forest_arrays),
        states,
        len(NODE_KINDS),
    )


def extract_main_text(pages: DataFrame, model: TreeCRF) -> DataFrame:
    """Add a `text` column with the main text extracted from each page's full `html`, one block per line.

    A block is kept if its marginal probability exceeds both `_MIN_MARGINAL` and half the page's highest block marginal.
    Null pages and pages with no such block get an empty string. All rows are preserved, including duplicates, and an
    existing `text` column is overwritten.
    """

    @arrow_udf("string")
    def extract_text_udf(htmls: pa.Array) -> pa.Array:
        texts = (
            text
            for chunk in chunk_texts(htmls)
            for text in predict_main_texts(htmls[chunk].to_pylist(), model)
        )
        return pa.array(texts, pa.string())

    limit_arrow_batches(pages.sparkSession)
    return pages.withColumn("text", extract_text_udf(_sanitize_utf8("html")))


def predict_main_texts(htmls: list[str | None], model: TreeCRF) -> list[str]:
    """Predict the main text of each page."""
    pages = list(map(parse, htmls))
    texts = [node.text for page in pages for node in page.nodes]
    marginals = model.marginals(build_forest(pages)) * np.array(list(map(bool, texts)))
    main_texts = []
    for start, end in pairwise(counts_to_offsets([len(page.nodes) for page in pages])):
        is_main_text = marginals[start:end] > max(
            _MIN_MARGINAL, marginals[start:end].max() / 2
        )
        main_texts.append("\n".join(compress(texts[start:end], is_main_text)))
    return main_texts


def _sanitize_utf8(col_name: str) -> Column:
    return make_valid_utf8(col_name).alias(col_name)


def _extract_text_from_markup(page: Page) -> str | None:
    articles = [
        page.nodes[index + 1 : node.end]
        for index, node in enumerate(page.nodes)
        if node.tag == "article"
    ]
    if len(articles) != 1 or all(node.tag != "h1" for node in articles[0]):
        return None
    if any(
        node.tag not in _BODY_TEXT_TAGS
        or node.names
        or 2 * node.link_chars > len(node.text)
        for node in articles[0]
    ):
        return None
    return "\n".join(node.text for node in articles[0] if node.text)


def _label_nodes(page: Page, main_text: str) -> list[int]:
    """Label each node 1 if its subtree contains a block aligned with a line of `main_text`, and 0 otherwise."""
    leaves = [index for index, node in enumerate(page.nodes) if node.text]
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    matches = SequenceMatcher(
        None, [page.nodes[leaf].text for leaf in leaves], lines
    ).get_matching_blocks()
    matched_leaves = {
        leaf for start, _, size in matches for leaf in leaves[start : start + size]
    }
    prefix_counts = [
        0,
        *accumulate(index in matched_leaves for index in range(len(page.nodes))),
    ]
    return [
        int(prefix_counts[node.end] > prefix_counts[index])
        for index, node in enumerate(page.nodes)
    ]
