"""Text column expressions: splitting, tokenizing, markup and HTML reduction.

All functions take and return ``Column`` objects built from Spark built-ins
(regular expressions and higher-order array functions), so they run in the
JVM with no Python per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the trainer's tokenizer: a single space or a line feed.
_SEP = "[ \\n]"

# A token of the trainer: from the first to the last 'a'-'z' letter of a
# space/line-feed separated piece.
_TOKEN_PATTERN = "[a-z](?:[^ \\n]*[a-z])?"

# Unicode white space (the White_Space property), for the stricter tokenizer.
_WS = "\\p{IsWhite_Space}"


def split_text(text: Column) -> Column:
    """Split at every single space and line feed, as the training tokenizer does.

    Leading and inner empty pieces stay, trailing ones go.  Text made only of
    spaces and line feeds gives ``[]`` when it holds a space and ``['']``
    otherwise (so ``''`` and ``'\\n'`` give ``['']``); null stays null.
    """
    only_separators = text.rlike("\\A[ \\n]*\\z")
    trimmed = F.regexp_replace(text, "[ \\n]+\\z", "")
    return (F.when(text.isNull(), F.lit(None).cast("array<string>"))
            .when(only_separators,
                  F.when(text.contains(" "), F.array().cast("array<string>"))
                  .otherwise(F.array(F.lit(""))))
            .otherwise(F.split(trimmed, _SEP, -1)))


def tokenize(text: Column) -> Column:
    """Lower-case tokens with non 'a'-'z' edges stripped and empties dropped.

    One regular expression finds, in each space/line-feed piece, the span from
    its first to its last 'a'-'z' letter, which is what stripping both edges
    leaves.  Null text gives ``[]``.
    """
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(_TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def tokenize_keep_empty(text: Column) -> Column:
    """The training tokenizer's exact pieces, keeping its empty strings.

    Each piece of :func:`split_text` of the lower-cased text is stripped of
    leading and trailing characters outside 'a'-'z'; empty results stay in
    place.  Null text gives ``[]``.
    """
    pieces = split_text(F.lower(text))
    stripped = F.transform(pieces, lambda p: F.regexp_replace(p, "^[^a-z]+|[^a-z]+$", ""))
    return F.coalesce(stripped, F.array().cast("array<string>"))


def word_tokens(text: Column) -> Column:
    """Stricter tokens: Unicode letters with single inner apostrophes or hyphens.

    Pieces are separated by runs of Unicode white space; the edges of a piece
    are stripped to its first and last letter and the piece is kept only when
    nothing but letters and single inner ``'`` or ``-`` remain.
    """
    cores = F.regexp_extract_all(
        F.lower(text), F.lit(f"\\p{{L}}(?:[^{_WS}]*\\p{{L}})?"), 0)
    kept = F.filter(cores, lambda w: w.rlike("^\\p{L}+(?:['-]\\p{L}+)*$"))
    return F.coalesce(kept, F.array().cast("array<string>"))


def _codepoint_to_string(code: Column) -> Column:
    """The one-character string of a Unicode code point (decoded as UTF-32)."""
    return F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")


def worked_out_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once a row however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def decode_numeric_entities(text: Column) -> Column:
    """As :func:`_decode_numeric`, where the text holds any numeric entity."""
    return worked_out_once(text, lambda t: F.when(t.contains("&#"), _decode_numeric(t)).otherwise(t))


def _decode_numeric(text: Column) -> Column:
    """Replace ``&#NNN;`` and ``&#xHH;`` by the characters they name.

    The text is cut so that every numeric entity is a piece of its own; those
    pieces are decoded and all pieces joined again.  Entities naming no valid
    character are left as written.
    """
    # Look-behind takes no pattern of unlimited length, so very long runs of zeros go first.
    text = F.regexp_replace(text, "(&#[xX]?)0{40,}(?=[0-9a-fA-F]{1,7};)", "$1")
    dec = "&#0{0,40}[0-9]{1,7};"
    hexa = "&#[xX]0{0,40}[0-9a-fA-F]{1,6};"
    cut = f"(?={dec})|(?={hexa})|(?<={dec})|(?<={hexa})"

    def decode_piece(p: Column) -> Column:
        is_dec = p.rlike(f"^{dec}$")
        is_hex = p.rlike(f"^{hexa}$")
        digits = F.regexp_extract(p, "^&#[xX]?0*([0-9a-fA-F]+);$", 1)
        code = (F.when(is_dec, F.try_to_number(digits, F.lit("9999999")))
                .when(is_hex, F.conv(digits, 16, 10).cast("decimal(10,0)")))
        code = code.cast("bigint")
        valid = (code >= 1) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        return F.when(valid, _codepoint_to_string(code)).otherwise(p)

    return F.array_join(F.transform(F.split(text, cut, -1), decode_piece), "")


def _decode_named(text: Column, names: list[tuple[str, str]]) -> Column:
    for entity, char in names:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


# Named entities decoded in wiki markup, each with the character it stands for;
# &amp; is handled last on its own so that '&amp;lt;' stays '&lt;'.
WIKI_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&nbsp;", "\u00a0"),
                 ("&ndash;", "\u2013"), ("&middot;", "\u00b7")]

# Named entities decoded in crawled HTML, as above.
HTML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                 ("&nbsp;", "\u00a0"), ("&middot;", "\u00b7"), ("&copy;", "\u00a9")]


def decode_entities(text: Column, names: list[tuple[str, str]]) -> Column:
    """Decode the given named entities and numeric ones, then ``&amp;`` last."""
    text = _decode_named(text, names)
    text = decode_numeric_entities(text)
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def _passes(text: Column, opening: str, closing: str) -> Column:
    """An array with an element for each level that the text nests its brackets."""
    def count(state: Column, mark: Column) -> Column:
        depth = F.greatest(F.lit(0), state["depth"] + F.when(mark.rlike(opening), 1).otherwise(-1))
        return F.struct(depth.alias("depth"), F.greatest(state["deepest"], depth).alias("deepest"))

    marks = F.regexp_extract_all(text, F.lit(f"{opening}|{closing}"), F.lit(0))
    deepest = F.aggregate(marks, F.struct(F.lit(0).alias("depth"), F.lit(0).alias("deepest")), count)["deepest"]
    return F.when(deepest > 0, F.sequence(F.lit(1), deepest)).otherwise(F.array().cast("array<int>"))


def remove_nested(text: Column, opening: str, closing: str, innermost: str) -> Column:
    """Remove bracketed parts, innermost first, in as many passes as the text nests them."""
    return worked_out_once(text, lambda whole: F.aggregate(
        _passes(whole, opening, closing), whole, lambda t, _: F.regexp_replace(t, innermost, "")))


# The inside of a link that holds no other link: text, [...] parts and lone
# brackets. A ] just before the link's end closes no part.
_IN_LINK = r"(?:[^\[\]]++|\[[^\[\]]*+\](?!\](?!\]))|\[(?!\[)|\](?!\]))*+"
_FILE = r"\s*+(?:file|image|category)\s*+:"


def remove_file_links(text: Column) -> Column:
    """Remove file, image and category links with their captions.

    Captions may hold links to any depth. Each pass removes the file links
    without any, then reduces the innermost other links to their labels, as
    happens to all of them in the end.
    """
    def one_level(t: Column, _: Column) -> Column:
        t = F.regexp_replace(t, rf"(?i)\[\[{_FILE}{_IN_LINK}\]\]", "")
        return F.regexp_replace(t, rf"(?i)\[\[(?!{_FILE})(?:[^\[\]|]*+\|)?([^\[\]]*+)\]\]", "$1")

    def every_level(t: Column) -> Column:
        return F.when(t.rlike(rf"(?i)\[\[{_FILE}"), F.aggregate(_passes(t, r"\[\[", r"\]\]"), t, one_level)).otherwise(t)

    return worked_out_once(text, every_level)


def markup_to_text(markup: Column) -> Column:
    """Plain text of MediaWiki markup, by an ordered chain of rewrites.

    Comments and references go first, then templates (innermost first), tables,
    file/image/category links; other links keep their label; external links
    keep their label; bare URLs and tags go; emphasis quotes and heading marks
    go; entities are decoded with ``&amp;`` last.
    """
    t = F.regexp_replace(markup, "(?s)<!--.*?-->", "")
    t = F.regexp_replace(t, "(?is)<ref\\b[^>]*/>", "")
    t = F.regexp_replace(t, "(?is)<ref\\b[^>]*>.*?</ref\\s*>", "")
    t = remove_nested(t, r"\{\{", r"\}\}", r"\{\{(?:[^{}]++|\{(?!\{)|\}(?!\}))*+\}\}")
    t = remove_nested(t, r"\{\|", r"\|\}", r"\{\|(?:[^{|]++|\{(?!\|)|\|(?!\}))*+\|\}")
    t = remove_file_links(t)
    t = F.regexp_replace(t, "\\[\\[(?:[^\\[\\]|]*\\|)?([^\\[\\]]*)\\]\\]", "$1")
    t = F.regexp_replace(t, "\\[https?://[^\\s\\]]*\\s+([^\\]]*)\\]", "$1")
    t = F.regexp_replace(t, "https?://[^\\s<>\\[\\]{}|\"]+", "")
    t = F.regexp_replace(t, "</?[A-Za-z][^>]*>", "")
    t = F.regexp_replace(t, "'{2,}", "")
    t = F.regexp_replace(t, "(?m)^=+|=+$", "")
    return decode_entities(t, WIKI_ENTITIES)


def article_plain_text(title: Column, markup: Column) -> Column:
    """The title, a line break, then the markup reduced to plain text."""
    return F.concat(title, F.lit("\n"), markup_to_text(markup))


def html_to_text(html: Column) -> Column:
    """Visible text of an HTML page.

    Script and style elements go with their content (to the end when left
    open), then comments and all tags; entities are decoded with ``&amp;``
    last; white-space runs collapse to one space and the ends are trimmed.
    """
    t = F.regexp_replace(html, "(?is)<script\\b[^>]*>.*?(?:</script\\s*>|\\z)", "")
    t = F.regexp_replace(t, "(?is)<style\\b[^>]*>.*?(?:</style\\s*>|\\z)", "")
    t = F.regexp_replace(t, "(?s)<!--.*?-->", "")
    t = F.regexp_replace(t, "(?s)<[^>]*>", "")
    t = decode_entities(t, HTML_ENTITIES)
    t = F.regexp_replace(t, f"{_WS}+", " ")
    return F.regexp_replace(t, f"\\A{_WS}+|{_WS}+\\z", "")


def html_lang(html: Column) -> Column:
    """Primary language of a page from the ``lang`` attribute of ``<html>``.

    The first ``lang`` attribute of the first ``<html>`` start tag, quoted or
    not, any case; ``xml:lang`` does not count.  The value is cut at ``-`` or
    ``_`` and lower-cased; pages without one give null.
    """
    tag = F.regexp_extract(html, "(?is)<html\\b[^>]*>", 0)
    value = F.regexp_extract(
        tag, "(?i)[\\s\"'/]lang\\s*=\\s*(\"[^\"]*\"|'[^']*'|[^\\s\"'>]*)", 1)
    raw = F.regexp_replace(value, "^[\"']|[\"']$", "")
    primary = F.lower(F.regexp_extract(raw, "^[^-_]*", 0))
    return F.when(primary != "", primary)
