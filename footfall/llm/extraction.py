"""Extract visible text from web pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from footfall.llm.html_layout import render, extract_title
from footfall.llm.html_tree import build_tree
from footfall.llm.tasks import map_texts, sanitize_text


def _render_chunk(chunk):
    trees = map(build_tree, chunk["text"].to_pylist())
    titles, texts = zip(*((extract_title(tree), render(tree)) for tree in trees))
    return chunk["page_id"], chunk["url"], titles, texts


def extract_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url, title, text and n_chars for each row of ``pages`` (page_id, url, html).

    The text is everything a browser would display, including menus and footers. Paragraphs are
    separated by blank lines, list items get markers and indentation, and table cells are aligned.
    Styles within the page can hide text; external stylesheets and scripts are not evaluated.

    Null or empty HTML gives empty text, and a missing title is null. Malformed markup never raises,
    and pages are rendered in full regardless of length or nesting depth. Each input row produces
    one output row, including duplicates and rows with nulls. Other columns are ignored. Empty input
    gives empty output.
    """
    rendered_df = map_texts(
        pages.select("page_id", "url", sanitize_text("html")),
        _render_chunk,
        "page_id bigint, url string, title string, text string",
    )
    return rendered_df.withColumn("n_chars", length("text").cast("bigint"))
