"""Extract visible text from HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The HTML elements that start a new line.
_BLOCK_ELEMENTS = """
    address article aside blockquote body br dd div dl dt figcaption figure footer form h1 h2 h3 h4
    h5 h6 head header hr li main nav ol p pre section table td th title tr ul
""".split()

# The most common HTML entities. The ampersand comes last to avoid double decoding.
_HTML_ENTITIES = {
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&quot;": '"',
    "&#39;": "'",
    "&lt;": "<",
    "&gt;": ">",
    "&amp;": "&",
}

_HIDDEN_CONTENT_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script>|\z)|style\b.*?(?:</style>|\z))"
)
_BLOCK_TAG_PATTERN = rf"(?i)</?(?:{'|'.join(_BLOCK_ELEMENTS)})(?:[\s/][^<>]*)?>"
_OTHER_TAG_PATTERN = r"<[/!?]?[A-Za-z][^<>]*>"


def extract_visible_text(html: Column | str) -> Column:
    """Extract page text as one trimmed line per block, dropping scripts, styles and comments.

    Tags need not be balanced. Returns null for null input.
    """
    text = html
    for pattern, replacement in (
        (_HIDDEN_CONTENT_PATTERN, ""),
        (_BLOCK_TAG_PATTERN, "\n"),
        (_OTHER_TAG_PATTERN, ""),
    ):
        text = F.regexp_replace(text, pattern, replacement)
    for entity, character in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    lines = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r")))
    return F.array_join(F.array_remove(lines, ""), "\n")
