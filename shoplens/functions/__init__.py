"""Column expressions shared by the readers and the analyses."""

from shoplens.functions.text import (
    code_point_initial,
    int_div,
    int_mean,
    is_digits,
    is_long_text,
    list_items,
    null_text,
    prefix_name,
    split_all,
    split_dropping_trailing,
    usable_list,
)

__all__ = [
    "code_point_initial", "int_div", "int_mean", "is_digits", "is_long_text", "list_items",
    "null_text", "prefix_name", "split_all", "split_dropping_trailing", "usable_list",
]
