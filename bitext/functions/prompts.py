"""Prompt rendering: the tagged fine-tuning prompt and the chat prompt used at
inference time. Both are plain ``concat`` expressions, so a null text gives a
null prompt (``format_string`` would print the word ``null``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PromptTags:
    """Tags of the five-line training prompt."""

    begin: str = "<med_translation>"
    direction: str = "<en_to_ko>"
    source_open: str = "<source_text>"
    source_close: str = "</source_text>"
    target_open: str = "<target_text>"
    target_close: str = "</target_text>"
    end: str = "<end_translation>"


DEFAULT_TAGS = PromptTags()

# Our own wording of the translation instructions; it ends with a newline.
DEFAULT_INSTRUCTIONS = (
    "You translate English clinical text into Korean for medical records.\n"
    "- Answer with one formal Korean sentence and nothing else.\n"
    "- Keep every number, unit and medical notation exactly as written.\n"
    "- Use accurate clinical terminology.\n"
    "- Do not add facts that the source does not state.\n"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters of a chat template: each message renders as
    ``start + role + newline + content + end + newline``; the prompt then
    opens the reply turn with ``start + reply_role + newline``."""

    start: str = "<|start|>"
    end: str = "<|end|>"
    reply_role: str = "assistant"


DEFAULT_TEMPLATE = ChatTemplate()


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def training_prompt(source: Column | str, target: Column | str, tags: PromptTags = DEFAULT_TAGS) -> Column:
    """Five lines joined by newlines, one space on each side of each value."""
    return F.concat(
        F.lit(f"{tags.begin}\n{tags.direction}\n{tags.source_open} "),
        _col(source),
        F.lit(f" {tags.source_close}\n{tags.target_open} "),
        _col(target),
        F.lit(f" {tags.target_close}\n{tags.end}"),
    )


def chat_messages(
    text: Column | str,
    instructions: str = DEFAULT_INSTRUCTIONS,
    source_label: str = "English: ",
    user_cue: str = "Korean:",
) -> Column:
    """A system message (instructions, then the source text) and a user cue.

    A null text gives null messages.
    """
    text = _col(text)
    msgs = F.array(
        F.struct(F.lit("system").alias("role"), F.concat(F.lit(instructions + source_label), text).alias("content")),
        F.struct(F.lit("user").alias("role"), F.lit(user_cue).alias("content")),
    )
    return F.when(text.isNull(), F.lit(None)).otherwise(msgs)


def chat_render(messages: Column | str, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Flatten messages into model input and open the reply turn."""
    messages = _col(messages)
    body = F.array_join(
        F.transform(
            messages,
            lambda m: F.concat(F.lit(template.start), m["role"], F.lit("\n"), m["content"], F.lit(template.end + "\n")),
        ),
        "",
    )
    return F.concat(body, F.lit(f"{template.start}{template.reply_role}\n"))
