"""Column expressions. Everything here is a built-in Spark expression, so it
runs inside whole-stage code generation with no Python worker."""

from bitext.functions.text import (
    WS_CLASS,
    NON_WS_CLASS,
    collapse_whitespace,
    unify_quotes,
    normalize_text,
    strip_quotes,
    stringify,
    is_blank,
    code_points,
)
from bitext.functions.tokens13a import tokenize_13a, lower_tokens
from bitext.functions.numbers import DEFAULT_UNITS, number_tokens
from bitext.functions.register import register_label, first_content_line
from bitext.functions.prompts import (
    DEFAULT_TAGS,
    DEFAULT_INSTRUCTIONS,
    training_prompt,
    chat_messages,
    chat_render,
)

__all__ = [
    "WS_CLASS",
    "NON_WS_CLASS",
    "collapse_whitespace",
    "unify_quotes",
    "normalize_text",
    "strip_quotes",
    "stringify",
    "is_blank",
    "code_points",
    "tokenize_13a",
    "lower_tokens",
    "DEFAULT_UNITS",
    "number_tokens",
    "register_label",
    "first_content_line",
    "DEFAULT_TAGS",
    "DEFAULT_INSTRUCTIONS",
    "training_prompt",
    "chat_messages",
    "chat_render",
]
