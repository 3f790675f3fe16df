"""Ordered keyword cascade from free-text recall reasons to a three-level hazard taxonomy.

Matching is plain substring search in the lower-cased reason, with no word
boundaries.  The first step that matches wins, and inside a step the earliest
keyword of the list wins wherever it sits in the text.  The whole cascade is
one pass over literal arrays of keywords that yields a rule number, and a
small broadcast table gives the rule's three labels.  No shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safeplate.functions import vocab
from safeplate.functions.text import with_value

PRODUCT_CONTAMINANT = "Product Contaminant"
#: Keywords that are searched at a time.
PART = 32


@dataclass(frozen=True)
class Rule:
    """One branch of the cascade: any keyword matches (and, optionally, a context must be present)."""

    keywords: tuple[str, ...]
    labels: tuple[str | None, str | None, str | None]
    needs: str | None = None  # name of a context condition that must also hold


@dataclass
class HazardRules:
    """The cascade as data; callers may pass their own vocabularies."""

    pathogens: list = field(default_factory=lambda: vocab.PATHOGENS)
    allergens: list = field(default_factory=lambda: vocab.ALLERGENS)
    allergen_cues: list = field(default_factory=lambda: vocab.ALLERGEN_CUES)
    chemicals: list = field(default_factory=lambda: vocab.CHEMICALS)
    rasff_contaminants: list = field(default_factory=lambda: vocab.RASFF_CONTAMINANTS)
    foreign_objects: list = field(default_factory=lambda: vocab.FOREIGN_OBJECTS)
    process_issues: list = field(default_factory=lambda: vocab.PROCESS_ISSUES)
    biological_words: list = field(default_factory=lambda: vocab.BIOLOGICAL_WORDS)
    color_words: list = field(default_factory=lambda: vocab.COLOR_WORDS)
    color_phrases: list = field(default_factory=lambda: vocab.COLOR_PHRASES)

    def rules(self) -> list[Rule]:
        out: list[Rule] = []

        def add(groups, labels_for, needs=None):
            for label, words in groups:
                labels = labels_for(label)
                # adjacent keywords with the same labels share one branch
                if out and out[-1].labels == labels and out[-1].needs == needs:
                    prev = out.pop()
                    out.append(Rule(prev.keywords + tuple(words), labels, needs))
                else:
                    out.append(Rule(tuple(words), labels, needs))

        add(self.pathogens, lambda s: (PRODUCT_CONTAMINANT, "Biological Contamination", s))
        add(self.allergens, lambda s: (PRODUCT_CONTAMINANT, "Allergens", s), needs="allergen_context")
        add(self.chemicals, lambda s: (PRODUCT_CONTAMINANT, "Chemical Contamination", s))
        add(self.rasff_contaminants, lambda s: (PRODUCT_CONTAMINANT, "Chemical Contamination", s))
        add(self.foreign_objects, lambda s: (PRODUCT_CONTAMINANT, "Foreign Objects", s))
        colors = (PRODUCT_CONTAMINANT, "Undeclared Food Colors", "Undeclared Food Colors - Other")
        out.append(Rule(tuple(self.color_words), colors, needs="undeclared"))
        out.append(Rule(tuple(self.color_phrases), colors))
        add(self.process_issues, lambda g: ("Process Issue", g, f"{g} - Other"))
        out.append(Rule(tuple(self.allergen_cues), (PRODUCT_CONTAMINANT, "Allergens", "Allergens - Other")))
        out.append(Rule(tuple(self.biological_words),
                        (PRODUCT_CONTAMINANT, "Biological Contamination", "Biological Contamination - Other")))
        return out


DEFAULT_RULES = HazardRules()


def _label_rows(rules: HazardRules) -> list[tuple[int, str | None, str | None, str | None]]:
    compiled = rules.rules()
    labels = [("Other", "Other", None)] + [r.labels for r in compiled] + [("Other", "Other", "Other")]
    return [(i, a, b, c) for i, (a, b, c) in enumerate(labels, start=1)]


_NEEDS = {None: 0, "allergen_context": 1, "undeclared": 2}


def hazard_rule(col: Column | str, rules: HazardRules = DEFAULT_RULES) -> Column:
    """Number of the first cascade rule that matches the (already lower-cased) text in ``col``; never null.

    Rule 1 is a missing reason and the last rule is "anything else".  The
    keywords form literal arrays sorted by rule number, so the first keyword
    that the text contains gives the rule.  The expression stays small for
    vocabularies of some hundred words.
    """
    text = F.col(col) if isinstance(col, str) else col
    compiled = rules.rules()
    pairs = [(w, i, _NEEDS[rule.needs]) for i, rule in enumerate(compiled, start=2) for w in rule.keywords]
    context_words = F.lit(list(rules.allergen_cues) + ["label", "allerg"])
    other = len(compiled) + 2

    def first_in(low: Column, part: list[tuple[str, int, int]]) -> Column:
        """The rule of the first keyword of ``part`` that the text contains, or null."""
        words, needs = F.lit([w for w, _, _ in part]), F.lit([n for _, _, n in part])
        numbers = F.lit([None] + [r for _, r, _ in part])  # by the keyword's place from 1; 0 is "none found"

        def hit(word: Column, place: Column) -> Column:
            need = F.get(needs, place)
            return low.contains(word) & ((need == 0) | ((need == 1) & F.exists(context_words, lambda w: low.contains(w)))
                                         | ((need == 2) & low.contains("undeclared")))

        return F.get(numbers, F.array_position(F.transform(words, hit), True).cast("int"))

    def cascade(low: Column) -> Column:
        # once a part has a match, the later ones aren't searched
        found = F.coalesce(*[first_in(low, pairs[i:i + PART]) for i in range(0, len(pairs), PART)], F.lit(other))
        return F.when(low.isNull() | (low == ""), F.lit(1)).otherwise(found)

    # a join on a column that is never null needs no filter, which would run the cascade once more
    return F.coalesce(with_value(text, cascade), F.lit(other))


def classify_reasons(df: DataFrame, col: str = "reason", rules: HazardRules = DEFAULT_RULES,
                     prefix: str = "recall_") -> DataFrame:
    """Add ``recall_category``, ``recall_group`` and ``recall_subgroup`` for the text in ``col``.

    The text is lower-cased once, the cascade yields a rule number per row,
    and the three labels come from a broadcast table of one row per rule, so
    later filters on the labels never copy the cascade expression.
    """
    from safeplate.sources.tables import literal_table
    labels = literal_table(
        df.sparkSession, _label_rows(rules),
        f"__rule int, {prefix}category string, {prefix}group string, {prefix}subgroup string")
    ruled = (df.withColumn("__low", F.lower(F.col(col)))
             .withColumn("__rule", hazard_rule("__low", rules))
             .drop("__low"))
    return ruled.join(F.broadcast(labels), "__rule", "left").drop("__rule")
