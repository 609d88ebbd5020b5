"""Validate rows against domain constraints such as ``bp_systolic > bp_diastolic`` and report pass rates."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from cohortspark.functions.names import Names, col, quote_identifier, require_columns
from cohortspark.operators.features import cast_to_double

SCORE_COLUMN = "Domain Constraint Score"

_LOGICAL_OPERATORS = {"&": " AND ", "|": " OR ", "~": " NOT ", "!": " NOT "}
_STRING_LITERAL_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_COMPARISON_PATTERN = r"(?<![<>=!-])(<=|>=|==|!=|<>|<|>|=)(?![<>=])"
# Captures leading NOTs and the predicate after them, delimited by AND, OR or a comma (except the AND in BETWEEN).
_CONDITION_PATTERN = r"(?is)\b(?:and|or)\b|,|((?:\s*not\b)*)((?:\bbetween\b.*?\band\b|(?!\b(?:and|or)\b)[^,])+)"


def check_rules(
    table: DataFrame, rules: Mapping[str, str], text_columns: Names = None
) -> DataFrame:
    """Add one Boolean column per rule, named after the rule. Also supports streaming DataFrames.

    A rule is a Spark SQL predicate without CASE, with three extensions: column names may contain spaces without
    being quoted; ``&``, ``|`` and ``~`` mean AND, OR and NOT; and comparisons can be chained, as in
    ``18 <= age < 120``. A comparison with null or NaN is false, so its negation is true.

    String columns are cast to double unless listed in ``text_columns`` or compared directly with a string literal.
    Raises ``ValueError`` if a rule leaves a column's type ambiguous.
    """
    text_names = None if text_columns is None else require_columns(table, text_columns)
    operands = {}
    predicates = {
        name: expr(_translate_rule_to_sql(rule, table.schema, text_names, operands))
        for name, rule in rules.items()
    }
    return table.withColumns(operands).withColumns(predicates).drop(*operands)


def keep_obeying(table: DataFrame, rule: str, text_columns: Names = None) -> DataFrame:
    """Filter to rows that satisfy a rule such as ``18 <= age < 120``."""
    return (
        check_rules(table, {"_obeys": rule}, text_columns)
        .filter("_obeys")
        .drop("_obeys")
    )


def rule_scores(
    table: DataFrame, rules: Mapping[str, str], text_columns: Names = None
) -> DataFrame:
    """Compute ``n_rows``, ``n_satisfied`` and the pass rate ``score`` per ``rule_name`` in a single scan."""
    flag_cols = {name: f"_obeys_{i}" for i, name in enumerate(rules)}
    checked_df = check_rules(
        table, {flag_cols[name]: rule for name, rule in rules.items()}, text_columns
    )
    counts = [
        struct(
            lit(name).alias("rule_name"),
            count("*").alias("n_rows"),
            count_if(flag_col).alias("n_satisfied"),
        )
        for name, flag_col in flag_cols.items()
    ]
    return (
        checked_df.agg(array(*counts).alias("counts"))
        .select(inline("counts"))
        .withColumn("score", try_divide("n_satisfied", "n_rows"))
    )


def constraint_score(
    table: DataFrame, rule: str, text_columns: Names = None
) -> DataFrame:
    """Return a single-row DataFrame with the fraction of rows that satisfy the rule, or null for empty input."""
    return rule_scores(table, {"rule": rule}, text_columns).select(
        F.col("score").alias(SCORE_COLUMN)
    )


def _translate_rule_to_sql(
    rule: str,
    schema: StructType,
    text_names: list[str] | None,
    operands: dict[str, Column],
) -> str:
    """Translate a rule to Spark SQL, adding the normalized columns it references to ``operands`` in place."""
    column_indices = {
        identifier: i
        for i, name in enumerate(schema.names)
        for identifier in (name.lower(), quote_identifier(name.lower()))
    }
    column_pattern = "|".join(
        map(re.escape, sorted(column_indices, key=len, reverse=True))
    )
    literals = []

    def mask_token(token: re.Match) -> str:
        if token["text"]:
            literals.append(token["text"])
            return f"'{len(literals) - 1}'"
        return (
            f"#{column_indices[token['name'].lower()]}"
            if token["name"]
            else _LOGICAL_OPERATORS.get(token[0], token[0])
        )

    def resolve_operand(match: re.Match) -> str:
        field = schema[int(match["place"])]
        is_text = isinstance(field.dataType, StringType)
        skip_cast = field.name in (text_names or ()) or (
            is_text and bool(match["before"] or match["after"])
        )
        if is_text and literals and text_names is None and not skip_cast:
            raise ValueError(
                f"Cannot tell whether {field.name} is a number in {rule!r}; name the text_columns"
            )
        is_number = not skip_cast and (
            is_text or isinstance(field.dataType, FloatType | DoubleType)
        )
        alias = f"_rule_{'number' if is_number else 'value'}_{match['place']}"
        operands[alias] = cast_to_double(field) if is_number else col(field.name)
        return f"{match['before'] or ''}{alias}{match['after'] or ''}"

    token_pattern = rf"(?i)(?P<text>{_STRING_LITERAL_PATTERN})|(?<!\w)(?P<name>{column_pattern})(?![\w(])|\|\||!=|[&|~!]"
    sql = re.sub(token_pattern, mask_token, rule)
    if re.search(r"(?i)\bcase\b|->|--|/\*", sql):
        raise ValueError(f"A rule cannot hold CASE, lambdas or comments: {rule!r}")
    string_comparison_pattern = (
        r"\s*(?:[<>=!]+|(?:not\s+)?(?:in\s*\(|[ri]?like|between))\s*'"
    )
    sql = re.sub(
        rf"(?i)(?P<before>'\s*[<>=!]+\s*)?#(?P<place>\d+)(?P<after>{string_comparison_pattern})?",
        resolve_operand,
        sql,
    )
    return re.sub(
        r"'(\d+)'",
        lambda match: literals[int(match[1])],
        f"coalesce({_coalesce_comparisons(sql)}, false)",
    )


def _coalesce_comparisons(sql: str) -> str:
    """Coalesce null comparisons to false. Parenthesized subexpressions are swapped for placeholders, innermost first."""
    subexpressions = []

    def coalesce_condition(match: re.Match) -> str:
        parts = re.split(_COMPARISON_PATTERN, match[2] or "")
        comparisons = [
            "".join(parts[start : start + 3]) for start in range(0, len(parts) - 1, 2)
        ]
        return (
            f"{match[1]} coalesce({' AND '.join(comparisons or parts)}, false) "
            if comparisons or match[1]
            else match[0]
        )

    def rewrite_expression(flat_sql: str) -> str:
        return re.sub(
            r"\{(\d+)\}",
            lambda match: subexpressions[int(match[1])],
            re.sub(_CONDITION_PATTERN, coalesce_condition, flat_sql),
        )

    while innermost := re.search(r"\(([^()]*)\)", sql):
        subexpressions.append(f"({rewrite_expression(innermost[1])})")
        sql = f"{sql[: innermost.start()]}{{{len(subexpressions) - 1}}}{sql[innermost.end() :]}"
    return rewrite_expression(sql)
