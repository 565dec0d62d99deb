"""Spark SQL expression builders for the catalog's scalar business rules.

Every function takes SQL expression strings and returns one for use in ``selectExpr``, ``where`` or ``F.expr``.
A feed has hundreds of subexpressions; strings need only one JVM call per column instead of one per subexpression.
Results do not depend on ANSI mode or the session time zone.
"""
