"""Lookup columns: country harmonization, regions, severity scales and product types.

Each lookup compiles its vocabulary into literal maps or ``CASE WHEN``
chains at plan time, so the work is a per-row JVM expression with no join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from safeplate.functions import vocab
from safeplate.functions.text import strip_ws, title_case


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _literal_map(mapping: dict) -> Column:
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def harmonize_country(col: Column | str) -> Column:
    """One spelling per country.

    Strip white space (empty gives null); look the upper-cased value up among
    the aliases; on a miss keep a value that starts upper-case and is not all
    upper-case, otherwise title-case it.
    """
    s = strip_ws(_c(col))
    alias = F.try_element_at(_literal_map(vocab.country_aliases()), F.upper(s))
    first_upper = F.substring(s, 1, 1).rlike(r"^\p{Lu}$")
    all_upper = (s == F.upper(s)) & (s != F.lower(s))
    kept = F.when(first_upper & ~all_upper, s).otherwise(title_case(s))
    return F.when(s.isNull() | (s == ""), F.lit(None).cast("string")).otherwise(F.coalesce(alias, kept))


def country_region(col: Column | str) -> Column:
    c = _c(col)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c == "United Kingdom", "UK")
            .when(c.isin(vocab.EU_COUNTRIES), "EU")
            .when(c.isin(vocab.EFTA_COUNTRIES), "EFTA")
            .otherwise("Other"))


def is_eu_member(col: Column | str) -> Column:
    return F.coalesce(_c(col).isin(vocab.EU_COUNTRIES), F.lit(False))


def is_efta(col: Column | str) -> Column:
    return F.coalesce(_c(col).isin(vocab.EFTA_COUNTRIES), F.lit(False))


def fsis_class_level(col: Column | str) -> Column:
    """FSIS class digits 1-3 (also ``1.0``) become Class I-III; other values stay as they are."""
    c = _c(col)
    return (F.when(c.isin("1", "1.0"), "Class I")
            .when(c.isin("2", "2.0"), "Class II")
            .when(c.isin("3", "3.0"), "Class III")
            .otherwise(c))


def _severity_struct(level: Column, score: Column) -> Column:
    return F.struct(level.alias("level"), score.cast("int").alias("score"))


def us_severity(col: Column | str) -> Column:
    """Struct (level, score) of an exact US class text; anything else is Unknown 0."""
    c = _c(col)
    level = F.lit("Unknown")
    score = F.lit(0)
    for cls, (lv, sc) in reversed(list(vocab.US_SEVERITY.items())):
        level = F.when(c == cls, lv).otherwise(level)
        score = F.when(c == cls, sc).otherwise(score)
    return _severity_struct(level, score)


def rasff_severity(risk_col: Column | str, type_col: Column | str) -> Column:
    """Struct (level, score) for an EU notification.

    By lower-cased risk decision; when that is unknown, by the stripped,
    lower-cased notification type looked up exactly, then by the first entry
    that contains or is contained in the type; else Unknown 0.
    """
    risk = F.lower(_c(risk_col))
    t = F.lower(strip_ws(_c(type_col)))
    risk_level = None
    risk_score = None
    for name, (lv, sc) in reversed(list(vocab.RASFF_RISK_SEVERITY.items())):
        risk_level = F.when(risk == name, lv) if risk_level is None else F.when(risk == name, lv).otherwise(risk_level)
        risk_score = F.when(risk == name, sc) if risk_score is None else F.when(risk == name, sc).otherwise(risk_score)
    exact_level = exact_score = None
    for name, lv, sc in reversed(vocab.RASFF_TYPE_SEVERITY):
        exact_level = F.when(t == name, lv) if exact_level is None else F.when(t == name, lv).otherwise(exact_level)
        exact_score = F.when(t == name, sc) if exact_score is None else F.when(t == name, sc).otherwise(exact_score)
    part_level = F.lit("Unknown")
    part_score = F.lit(0)
    for name, lv, sc in reversed(vocab.RASFF_TYPE_SEVERITY):
        hit = t.isNotNull() & (t.contains(name) | F.lit(name).contains(t))
        part_level = F.when(hit, lv).otherwise(part_level)
        part_score = F.when(hit, sc).otherwise(part_score)
    level = F.coalesce(risk_level, exact_level, part_level)
    score = F.coalesce(risk_score, exact_score, part_score)
    return _severity_struct(level, score)


def rename_notification_type(col: Column | str) -> Column:
    """Old EU notification type names to the current ones, by exact match."""
    c = _c(col)
    return F.coalesce(F.try_element_at(_literal_map(vocab.RASFF_TYPE_RENAMES), c), c)


def uk_alert_type(col: Column | str) -> Column:
    """Alert type from the list of type URIs: the last URI that names a type wins; default ``Alert``."""
    uris = _c(col)

    def step(acc, uri):
        out = acc
        for marker, name in reversed(vocab.UK_TYPE_MARKERS):
            out = F.when(uri.contains(marker), F.lit(name)).otherwise(out)
        return out

    return F.aggregate(F.coalesce(uris, F.array().cast("array<string>")), F.lit("Alert"), step)


def uk_severity(col: Column | str) -> Column:
    c = _c(col)
    level = F.lit("Medium")
    score = F.lit(5)
    for name, (lv, sc) in vocab.UK_SEVERITY.items():
        level = F.when(c == name, lv).otherwise(level)
        score = F.when(c == name, sc).otherwise(score)
    return _severity_struct(level, score)


def product_category(col: Column | str) -> Column:
    """First keyword group found in the lower-cased text, else ``Other``."""
    low = F.lower(_c(col))
    out = F.lit("Other")
    for label, words in reversed(vocab.PRODUCT_CATEGORIES):
        cond = None
        for w in words:
            cond = low.contains(w) if cond is None else cond | low.contains(w)
        out = F.when(cond, label).otherwise(out)
    return out


def category_product_type(col: Column | str) -> Column:
    """Product type of a category: exact case-insensitive lookup, then substring fallbacks, else ``Other``."""
    c = _c(col)
    key = F.lower(strip_ws(c))
    mapping: dict[str, str] = {}
    for ptype, names in vocab.CATEGORY_PRODUCT_TYPES:
        for n in names:
            mapping.setdefault(n.lower(), ptype)
    fallback = F.lit("Other")
    low = F.lower(c)
    for words, ptype in reversed(vocab.CATEGORY_TYPE_FALLBACKS):
        cond = None
        for w in words:
            cond = low.contains(w) if cond is None else cond | low.contains(w)
        fallback = F.when(cond, ptype).otherwise(fallback)
    return (F.when(c.isNull() | (c == ""), "Unknown")
            .otherwise(F.coalesce(F.try_element_at(_literal_map(mapping), key), fallback)))


def industry_product_type(col: Column | str) -> Column:
    """Product type of an adverse-event industry name: exact lookup, else ``Other``."""
    mapping = {n: ptype for ptype, names in vocab.INDUSTRY_PRODUCT_TYPES for n in names}
    return F.coalesce(F.try_element_at(_literal_map(mapping), _c(col)), F.lit("Other"))
