"""Column expressions shared by the cleaning jobs and the analyses."""

from tillbook.functions.dates import drop_time, month_of, month_start, parse_month_first
from tillbook.functions.money import MONEY, line_net, to_money, try_money

__all__ = ["MONEY", "line_net", "to_money", "try_money", "drop_time", "month_of",
           "month_start", "parse_month_first"]
