"""Inspection of SQL predicates using Spark's parser."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import Column, SparkSession

_OPERATORS = {
    "EqualTo": "=",
    "LessThan": "<",
    "LessThanOrEqual": "<=",
    "GreaterThan": ">",
    "GreaterThanOrEqual": ">=",
}


class Conjunct(NamedTuple):
    """One of the top-level AND conditions of a predicate.

    ``function`` is the name of the outermost function, set if only its first argument references any ``columns``.
    ``comparison`` is (left column, operator or function, right column), set if the condition has exactly that form.
    """

    condition: Column
    columns: set[str]
    function: str | None
    comparison: tuple[str, str, str] | None


def _parse_predicate(spark: SparkSession, predicate: str) -> Any:
    return spark._jsparkSession.sessionState().sqlParser().parseExpression(predicate)


def _names(expression: Any) -> set[str]:
    attributes = expression.references().toList()
    return {attributes.apply(i).name().lower() for i in range(attributes.size())}


def _extract_comparison(expression: Any) -> tuple[str, str, str] | None:
    node_name = expression.nodeName()
    children = expression.children()
    if children.size() != 2 or node_name not in (*_OPERATORS, "UnresolvedFunction"):
        return None
    left, right = children.head(), children.last()
    if {left.nodeName(), right.nodeName()} != {"UnresolvedAttribute"}:
        return None
    operator = _OPERATORS.get(node_name) or expression.nameParts().mkString(".").lower()
    return left.name().lower(), operator, right.name().lower()


def get_referenced_columns(spark: SparkSession, predicate: str) -> set[str]:
    """Return the columns referenced by a predicate, lowercased and including any qualifier, e.g. ``target.id``."""
    return _names(_parse_predicate(spark, predicate))


def split_conjuncts(spark: SparkSession, predicate: str) -> list[Conjunct]:
    """Split a predicate into its top-level AND conditions."""
    to_column = getattr(
        spark._jvm, "org.apache.spark.sql.classic.ExpressionUtils"
    ).column
    conjuncts = []
    stack = [_parse_predicate(spark, predicate)]
    while stack:
        expr = stack.pop()
        node_name, function_name = expr.nodeName(), None
        if node_name == "And":
            stack += [expr.right(), expr.left()]
            continue
        children = expr.children()
        if (
            node_name == "UnresolvedFunction"
            and children.size() == 2
            and not _names(children.last())
        ):
            function_name = expr.nameParts().mkString(".").lower()
        conjuncts.append(
            Conjunct(
                Column(to_column(expr)),
                _names(expr),
                function_name,
                _extract_comparison(expr),
            )
        )
    return conjuncts
