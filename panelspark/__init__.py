"""panelspark: Spark-native analytics for panel data landed from a paged JSON API.

Panel data are numeric metrics observed for many entities over many periods.
The library ingests landed response pages, cleans and deduplicates
observations, derives a ratio metric, runs data-quality checks, publishes a
star schema and answers ranking, growth, period-over-period and
share-of-total questions, all as DataFrame operators on Spark's own
functions.
"""

__version__ = "0.1.0"
