"""General DataFrame operators, parameterised by column names."""
from caskworks.operators.columns import MissingColumnsError, cast_columns, project, require_columns
from caskworks.operators.ordering import preview, sort_by, sort_columns, top_k

__all__ = [
    "MissingColumnsError",
    "cast_columns",
    "preview",
    "project",
    "require_columns",
    "sort_by",
    "sort_columns",
    "top_k",
]
