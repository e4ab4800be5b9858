"""The normalised warehouse: candidate rows from each day's export, load logic and views.

A warehouse is any mapping from the eleven table names to DataFrames. The load rules are:

1. A day with no rows is `empty` and a day with a blocking validation error is `rejected`; neither changes any table.
2. Trailing spaces beyond a length limit are trimmed, and a missing discount defaults to 0.00.
3. A day's candidate rows are its distinct labels and channels, the first row of each customer, product and sale,
   and every row as an item.
4. A new key is inserted from its first row. Keys are unique across all days.
5. An existing customer's names and email are overwritten, even with nulls. No other stored values are updated.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Warehouse = Mapping[str, DataFrame]
