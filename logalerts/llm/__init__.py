"""Operators for preparing language-model training data on Spark.

Each module holds one operator on DataFrames and the report or job of
``(spark, data_dir)`` that applies it to a whole table.  Nothing else in the
library imports this package.
"""

import sys

from logalerts.session import send_code_by_value

send_code_by_value(sys.modules[__name__])
