"""Preprocessing of stored HTML pages for the standard library's character reference decoder."""

import re

_LONG_CHAR_REF = re.compile(r"&#([0-9]{9,})")


def shorten_char_refs(html: str) -> str:
    """Shorten each decimal character reference to at most eight digits without changing how it decodes.

    Python raises an error when parsing an integer with thousands of digits, so a single such reference would fail the
    whole job. Any eight-digit value already exceeds the maximum code point.
    """
    return _LONG_CHAR_REF.sub(lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", html)
