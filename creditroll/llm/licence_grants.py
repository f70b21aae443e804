"""Distinguish paragraphs that grant a named licence from those that only mention it."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditroll.llm.licence_templates import NAMES, SHORT_NAMES

# Phrases that indicate a grant when followed by a licence name.
GRANTING_VERBS = (
    "available|comes?|copied|distributed?|falls?|is|licensed?s?|modified|modify|offered|placed|"
    "provided|published|redistributed?|released?|reused?|shared|used?"
)
GRANT_PATTERN = (
    rf"(?:{GRANTING_VERBS})(?: \w+){{0,6}}? under|under the terms|(?:covered|governed) by|"
    r"(?:licensed|offered|released) as|"
    r"subject to|in (?:accordance|compliance) with|license(?: identifier)? :"
)

# Phrases that mark the rest of a clause as negated, historical or only an example.
NEGATION_PATTERN = (
    "compatible|formerly|if|instead of|neither|never|no longer|nor|not|ordinary|previously|"
    r"rather than|such as|unlike|(?:is|are|was|were)n t"
)

# Words allowed between a licence name and the end of a title.
VERSION_WORDS = r"license|version|v|v?\d+|international|unported|universal"


def normalize_statements(paragraph: Column) -> Column:
    """Normalize a paragraph to space-delimited lowercase words and `.,:` punctuation tokens.

    Removes negated clauses and sentences in which a licence refers to itself.
    """
    text = F.concat(
        F.lit(". "), F.replace(F.lower(paragraph), F.lit("licenc"), F.lit("licens"))
    )
    for pattern, replacement in (
        (r"(?<!\bv)[.!?](?=\s)|\z", " ; "),
        (r"[,(]", " , "),
        (":", " : "),
        (r"[^\p{L}\p{N};,:]+", " "),
        (rf" (?:{NEGATION_PATTERN})(?: (?!but )[^ ;,:]++)*+(?= )", " ,"),
        (r"(?<=;)[^;]*? this license [^;]*+", " "),
        (";", "."),
    ):
        text = F.regexp_replace(text, pattern, replacement)
    return text


def grant_pattern(family: str) -> str:
    """Build a regex matching a family's grant, title or attribution in `normalize_statements` output."""
    if family not in NAMES:
        return "(?!)"
    full_name = _build_name_pattern(NAMES[family], family)
    any_name = _build_name_pattern(NAMES[family] + SHORT_NAMES.get(family, []), family)
    version = f"(?: (?:{VERSION_WORDS})(?= ))*+"
    grant_clause = rf" (?:{GRANT_PATTERN})(?: [^ .]++){{0,20}}? {any_name} "
    return rf"{grant_clause}|\A \. (?:the )?{full_name}{version} [.,]| [.,:] {full_name}{version} \."


def _build_name_pattern(names: list[str], family: str) -> str:
    """Build a regex for `names`, excluding prefix matches on another family's name (e.g. `CC BY`)."""
    family_names = sorted(map(_normalize_name, names), key=len, reverse=True)
    other_names = [
        _normalize_name(name)
        for other in NAMES
        if other != family
        for name in NAMES[other]
    ]
    suffixes = {
        name[len(prefix) :]
        for name in other_names
        for prefix in family_names
        if name.startswith(f"{prefix} ")
    }
    return f"(?:{'|'.join(family_names)})(?!{'|'.join(sorted(suffixes)) or '(?!)'})"


def _normalize_name(name: str) -> str:
    return " ".join(re.findall("[a-z0-9]+", name.lower()))
