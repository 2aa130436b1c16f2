"""Column expressions that read fields out of HTML text with Spark's regular-expression functions.

There is no HTML parser on the JVM side of Spark, and a Python parser per row would be the slow
path. Pages of this site are regular, so elements are located with quote-aware patterns:

* a start tag is ``<name`` followed by attributes in which quoted values are skipped whole, so a
  ``>`` or an attribute-like text inside a quoted value never confuses the match;
* attributes may come in any order, attribute names are case-insensitive, values are exact;
* class attributes are matched as whitespace-separated tokens;
* an element's content ends at the first closing tag of the same name, so an element that nests
  inside its own tag name is not supported (cards, titles, spans and sections of this site never
  do that);
* comments, scripts and styles are removed before elements are looked for, in one left-to-right
  pass, so a commented-out card is not a card.

Entities are decoded with the JDK-side ``StringEscapeUtils.unescapeHtml4`` that ships with Spark,
only on strings that contain ``&``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rest of a start tag after its name: unquoted characters or whole quoted values. The runs are
# possessive: Java matches them in a loop, so a long text can't use up the stack.
_ATTRS = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
# Any markup that is not text: comment, tag, doctype or processing instruction. What several alternatives
# begin with stands before them, so other characters cost one comparison.
_MARKUP_NOFLAG = r"""<(?:(?s:!--.*?-->)|/?[A-Za-z](?:[^>"']++|"[^"]*+"|'[^']*+')*+>|![^>]*>|\?[^>]*>)"""
_MARKUP = "(?s)" + _MARKUP_NOFLAG
# Whitespace as Python's str.strip() sees it, including no-break spaces.
_WS = r"[\s\x1c-\x1f]"
_COMMENT = r"!--(?:[^-]++|-(?!->))*+-->"  # after its "<"


def _name(tag: str) -> str:
    return "(?i:%s)(?=[\\s/>])" % tag


def open_tag(tag: str) -> str:
    """Pattern of a start tag of ``tag`` with any attributes."""
    return "<" + _name(tag) + _ATTRS + ">"


def _up_to(attribute: str) -> str:
    """Pattern of a start tag's text up to an attribute and with it; the attribute begins with a space."""
    return r"""(?:[^>"'\s]++|"[^"]*+"|'[^']*+'|(?!%s)\s)*+%s""" % (attribute, attribute)


def _attr_equals(attr: str, value: str) -> str:
    v = value.replace(".", r"\.")
    return (r"\s(?i:%s)\s*=\s*(?:\"%s\"|'%s'|%s(?=[\s/>]))" % (attr, v, v, v))


def _class_token(token: str) -> str:
    return (
        r"\s(?i:class)\s*=\s*(?:\"(?:[^\"]*\s)?%s(?:\s[^\"]*)?\"|'(?:[^']*\s)?%s(?:\s[^']*)?'|%s(?=[\s/>]))"
        % (token, token, token)
    )


def open_tag_with_attr(tag: str, attr: str, value: str) -> str:
    """Pattern of a start tag whose attribute ``attr`` equals ``value`` exactly."""
    return "<" + _name(tag) + "(?=" + _up_to(_attr_equals(attr, value)) + ")" + _ATTRS + ">"


def open_tag_with_class(tag: str, token: str) -> str:
    """Pattern of a start tag whose class attribute holds ``token``."""
    return "<" + _name(tag) + "(?=" + _up_to(_class_token(token)) + ")" + _ATTRS + ">"


def _up_to_end(tag: str) -> str:
    """Pattern of all text before the first closing tag of ``tag``, read in runs without a ``<``."""
    return r"(?:[^<]++|<(?!/(?i:%s)\s*>))*+" % tag


def element(tag: str, start: str | None = None) -> str:
    """Pattern of a whole element; group 1 is its inner HTML."""
    return "(?s)%s(%s)</(?i:%s)\\s*>" % (start or open_tag(tag), _up_to_end(tag), tag)


def _raw_element(tag: str) -> str:
    """Pattern of a whole element after its ``<``."""
    return r"%s%s>%s</(?i:%s)\s*>" % (_name(tag), _ATTRS, _up_to_end(tag), tag)


def drop_ignorable(html: Column) -> Column:
    """Remove comments, scripts and styles, which hold no visible elements."""
    return F.regexp_replace(html, "<(?:%s|%s|%s)" % (_COMMENT, _raw_element("script"), _raw_element("style")), "")


def drop_comments(html: Column) -> Column:
    """Remove comments but keep scripts, whose text may contain comment-like sequences."""
    dropped = F.regexp_replace(html, "(?=<)(?:(<%s)|<%s)" % (_raw_element("script"), _COMMENT), "$1")
    return F.when(F.contains(html, F.lit("<!--")), dropped).otherwise(html)


def decode_entities(s: Column) -> Column:
    """Decode named and numeric character references; null stays null."""
    decoded = F.call_function(
        "reflect",
        F.lit("org.apache.commons.text.StringEscapeUtils"),
        F.lit("unescapeHtml4"),
        F.replace(s, F.lit("&apos;"), F.lit("'")),
    )
    return F.when(F.instr(s, "&") > 0, decoded).otherwise(s)


def strip_ws(s: Column) -> Column:
    """Trim whitespace at both ends, no-break spaces included."""
    return F.regexp_replace(s, r"(?U)^%s+|%s+$" % (_WS, _WS), "")


def text_of(fragment: Column) -> Column:
    """Text content of an HTML fragment: markup removed, entities decoded, untrimmed."""
    return decode_entities(F.regexp_replace(fragment, _MARKUP, ""))


def _nbsp_to_char(s: Column) -> Column:
    # Decode no-break-space references first so that trimming sees them as whitespace.
    return F.regexp_replace(s, r"&(?i:nbsp|#160|#x0*a0);", "\u00a0")


def stripped_text_of(fragment: Column) -> Column:
    """Each text node trimmed, empty nodes dropped, the rest joined with no separator.

    Removing every piece of markup together with the whitespace around it trims each text node
    at its tag-side ends in one regex pass; the outer ends are trimmed after.
    """
    text = F.regexp_replace(_nbsp_to_char(fragment), r"(?U)%s*(?:%s)%s*" % (_WS, _MARKUP_NOFLAG, _WS), "")
    return strip_ws(decode_entities(text))


def stripped_texts_of(fragments: Column) -> Column:
    """``stripped_text_of`` applied to every element of an array of fragments.

    The elements are joined with a control character that HTML text never holds, cleaned in one
    regex pass and split again, instead of evaluating a lambda per element.
    """
    sep = "\u0001"
    joined = F.array_join(fragments, sep)
    cleaned = F.regexp_replace(
        _nbsp_to_char(joined), r"(?U)%s*(?:%s)%s*" % (_WS, _MARKUP_NOFLAG, _WS), ""
    )
    cleaned = F.regexp_replace(decode_entities(cleaned), r"(?U)%s*\x01%s*" % (_WS, _WS), sep)
    parts = F.split(strip_ws(cleaned), sep)
    return F.when(F.size(fragments) > 0, parts).otherwise(F.array().cast("array<string>"))


def spaced_text_of(fragment: Column) -> Column:
    """Text nodes joined with one space, entities decoded; null or empty input gives null."""
    inner = F.regexp_replace(fragment, r"^(?:%s)+|(?:%s)+$" % (_MARKUP_NOFLAG, _MARKUP_NOFLAG), "")
    joined = decode_entities(F.regexp_replace(inner, r"(?:%s)+" % _MARKUP_NOFLAG, " "))
    return F.when(fragment.isNull() | (fragment == ""), F.lit(None)).otherwise(joined)


def attr_value(start_tag: Column, attr: str) -> Column:
    """Decoded value of attribute ``attr`` in a start tag; null when the attribute is absent."""
    raw = F.get(
        F.regexp_extract_all(
            start_tag,
            F.lit(r"(?s)^<[^\s/>]+" + _up_to(r"\s(?i:%s)\s*=" % attr) + r"\s*(\"[^\"]*\"|'[^']*'|[^\s\"'=<>`]+)"),
            F.lit(1),
        ),
        0,
    )
    return decode_entities(F.regexp_replace(raw, r"(?s)^([\"'])(.*)\1$", "$2"))


def first_match(html: Column, pattern: str, group: int = 0) -> Column:
    """First match of ``pattern`` (or one of its groups); null when nothing matches."""
    return F.get(F.regexp_extract_all(html, F.lit(pattern), F.lit(group)), 0)


def all_matches(html: Column, pattern: str, group: int = 0) -> Column:
    """Array of all matches of ``pattern`` (or of one group), in document order."""
    return F.regexp_extract_all(html, F.lit(pattern), F.lit(group))
