"""Main text of web pages from shallow text features.

A page is cut into flat text blocks. What a block is shows in its number of
words and the share of them inside links, in the same two figures of the blocks
before and after it, and in the elements around it. A decision tree, trained on
a small labelled table of blocks, tells article text from everything else.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.common import read

FEATURES = ["words", "link_density", "words_before", "density_before", "words_after", "density_after", "in_furniture", "in_article"]

#: Labelled blocks: the features in order, then 1 for article text and 0 for the rest.
LABELLED_BLOCKS = [
    # paragraphs and headings inside an article element
    (8, 0.0, 12, 0.0, 60, 0.0, 0, 1, 1), (60, 0.0, 8, 0.0, 45, 0.0, 0, 1, 1), (1, 0.0, 80, 0.0, 40, 0.0, 0, 1, 1),
    (3, 0.0, 0, 0.0, 0, 0.0, 0, 1, 1), (25, 0.2, 30, 0.0, 4, 0.0, 0, 1, 1), (120, 0.05, 90, 0.1, 14, 0.0, 0, 1, 1),
    (5, 0.0, 1, 1.0, 200, 0.0, 0, 1, 1), (40, 0.1, 6, 0.0, 12, 0.1, 0, 1, 1), (2, 0.0, 2, 0.0, 2, 0.0, 0, 1, 1),
    (15, 0.5, 70, 0.0, 60, 0.0, 0, 1, 1), (9, 0.0, 1, 1.0, 1, 1.0, 0, 1, 1), (300, 0.0, 10, 0.0, 9, 0.1, 0, 1, 1),
    (2, 0.0, 30, 0.3, 40, 0.0, 0, 1, 1), (1, 0.0, 2, 1.0, 40, 0.1, 0, 1, 1), (3, 0.0, 4, 0.5, 0, 0.0, 0, 1, 1), (4, 0.0, 9, 0.1, 3, 1.0, 0, 1, 1),
    # lists of links inside an article element
    (4, 1.0, 5, 1.0, 4, 1.0, 0, 1, 0), (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0), (6, 0.9, 50, 0.0, 5, 1.0, 0, 1, 0), (3, 1.0, 40, 0.0, 0, 0.0, 0, 1, 0),
    # menus, adverts, notices, forms, comments and other furniture, also inside an article element
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0), (2, 1.0, 1, 1.0, 1, 1.0, 1, 0, 0), (11, 0.0, 1, 1.0, 9, 0.0, 1, 0, 0), (30, 0.0, 25, 0.0, 20, 0.0, 1, 0, 0),
    (14, 0.1, 90, 0.0, 0, 0.0, 1, 0, 0), (60, 0.0, 45, 0.0, 50, 0.0, 1, 1, 0), (8, 0.0, 70, 0.0, 30, 0.0, 1, 1, 0), (150, 0.0, 12, 0.0, 60, 0.0, 1, 0, 0),
    (3, 0.0, 40, 0.0, 25, 0.0, 1, 1, 0), (22, 0.0, 5, 0.2, 8, 1.0, 1, 0, 0), (1, 0.0, 1, 1.0, 10, 0.0, 1, 0, 0), (90, 0.05, 4, 0.0, 80, 0.0, 1, 1, 0),
    # pages that mark no article: running text and what stands between it
    (55, 0.0, 40, 0.0, 70, 0.0, 0, 0, 1), (90, 0.1, 7, 0.0, 30, 0.0, 0, 0, 1), (20, 0.0, 60, 0.0, 45, 0.0, 0, 0, 1), (35, 0.0, 3, 1.0, 28, 0.0, 0, 0, 1),
    (7, 0.0, 45, 0.0, 65, 0.0, 0, 0, 1), (6, 0.0, 3, 1.0, 50, 0.0, 0, 0, 1), (18, 0.0, 25, 0.0, 6, 0.6, 0, 0, 1), (4, 0.0, 30, 0.0, 22, 0.0, 0, 0, 1),
    # and their unmarked menus, captions and closing lines
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0), (3, 0.7, 2, 1.0, 4, 1.0, 0, 0, 0), (5, 1.0, 60, 0.0, 3, 1.0, 0, 0, 0), (2, 0.0, 2, 1.0, 2, 1.0, 0, 0, 0),
    (9, 0.8, 4, 1.0, 30, 0.0, 0, 0, 0), (4, 0.0, 3, 1.0, 5, 0.5, 0, 0, 0), (3, 0.0, 5, 1.0, 0, 0.0, 0, 0, 0), (12, 1.0, 11, 1.0, 13, 1.0, 0, 0, 0),
]

#: Elements whose content is never page text.
HIDDEN = "script|style|noscript|template|title|select|textarea|button|svg|iframe|object|canvas"
#: Elements that stand within a line of text and do not end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements around page furniture, and words in class, id or role that mark it, unless a word such as "has-" comes before.
FURNITURE = frozenset("nav footer aside form dialog menu".split())
FURNITURE_MARKS = re.compile(
    r"(?:^|[\s_-])(?<!has[_-])(?<!with[_-])(?<!no[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|"
    r"related|repl(?:y|ies)|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: Around an article, other marks than these name the whole page's layout. An article among comments is a comment.
COMMENT_MARKS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|repl(?:y|ies))(?:$|[\s_-])", re.I)
ARTICLES = ("article", "main")
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{HIDDEN})\b[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)|"
    r"<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>|<[!?][^>]*>", re.I | re.S)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _marked(marks: re.Pattern, attributes: str) -> bool:
    return any(marks.search(" ".join(found)) for found in MARKS.findall(attributes))


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in FURNITURE or name == "header" and not in_article:
        return True
    return name not in ("body", "html", *ARTICLES) and _marked(FURNITURE_MARKS, attributes)


def text_blocks(page: str) -> list[tuple[str, int, float, int, int]]:
    """The flat blocks of a page: text, words, link density, and whether furniture or an article surrounds it."""
    blocks, pieces = [], []
    # Name, whether furniture and whether an article surrounds the content, and whether these are comments.
    open_elements: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]
    in_link, linked, marked_paragraph = False, 0, False

    def close_block() -> None:
        nonlocal linked
        words = html.unescape("".join(pieces)).split()
        if words:
            blocks.append((" ".join(words), len(words), min(1.0, linked / len(words)), int(open_elements[-1][1] or marked_paragraph), int(open_elements[-1][2])))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        if in_link:
            linked += len(text.split())

    at = 0
    for tag in MARKUP.finditer(page):
        add(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            pieces.append(" ")
        elif name == "a":
            in_link = not tag["end"]
        if name in INLINE or name == "br":
            continue
        close_block()
        # Paragraphs may lack an end tag; the next block ends them.
        marked_paragraph = name == "p" and not tag["end"] and _marked(FURNITURE_MARKS, tag["attributes"] or "")
        if tag["end"]:
            place = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i][0] == name), None)
            if place:
                del open_elements[place:]
        elif name not in VOID and name != "p" and not (tag["attributes"] or "").endswith("/"):
            _, furniture, article, comments = open_elements[-1]
            attributes = tag["attributes"] or ""
            comments = comments or _marked(COMMENT_MARKS, attributes) and name not in ("body", "html")
            if name in ARTICLES and not article and not comments:
                furniture = False
            furniture = furniture or _is_furniture(name, attributes, article)
            open_elements.append((name, furniture, article or name in ARTICLES, comments))
    add(page[at:])
    close_block()
    return blocks


def fit_block_tree(spark: SparkSession) -> tuple | float:
    """Trains the tree on the labelled blocks; nested ``(feature, threshold, below, above)`` with classes as leaves."""
    table = spark.createDataFrame([tuple(map(float, row)) for row in LABELLED_BLOCKS], [*FEATURES, "label"]).coalesce(1)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table)
    lines = iter(DecisionTreeClassifier(maxDepth=5, seed=1).fit(rows).toDebugString.splitlines()[1:])

    def node() -> tuple | float:
        line = next(lines).strip()
        if line.startswith("Predict"):
            return float(line.split(":")[1])
        feature, threshold = re.search(r"feature (\d+) <= ([-\d.E]+)", line).groups()
        below = node()
        next(lines)
        return int(feature), float(threshold), below, node()

    return node()


def article_text(page: str, tree: tuple | float) -> str:
    """The blocks that the tree takes for article text, one per line."""
    blocks = text_blocks(page)
    kept = []
    around = [(0, 0.0), *((words, density) for _, words, density, _, _ in blocks), (0, 0.0)]
    for n, (text, words, density, furniture, article) in enumerate(blocks):
        features = (words, density, *around[n], *around[n + 2], furniture, article)
        node = tree
        while isinstance(node, tuple):
            feature, threshold, below, above = node
            node = below if features[feature] <= threshold else above
        if node == 1.0:
            kept.append(text)
    return "\n".join(kept)


def with_article_text(pages: DataFrame, name: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html``; empty where a page is null or has none. A column of that name is replaced."""
    tree = fit_block_tree(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(documents: pd.Series) -> pd.Series:
        return documents.map(lambda page: article_text(page, tree))

    return pages.withColumn(name, extract(F.coalesce("html", F.lit(""))))


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    return with_article_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
