"""Column expressions shared by the jobs. All are built-in Spark expressions, so they run
inside whole-stage code generation with no Python in the data path."""

from sitelens.functions.fields import (
    DUMP_NULL,
    glob_to_like,
    int32_field,
    nth_field,
    split_keep_empty,
    split_drop_trailing,
    strip_control,
)
from sitelens.functions.titles import java_string_hash, title_id, title_key

__all__ = [
    "DUMP_NULL",
    "glob_to_like",
    "int32_field",
    "java_string_hash",
    "nth_field",
    "split_drop_trailing",
    "split_keep_empty",
    "strip_control",
    "title_id",
    "title_key",
]
