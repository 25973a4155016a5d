"""sessionbars: intraday futures bars on a Chicago trading calendar, as Spark DataFrame jobs.

The package loads one-minute OHLCV bars from vendor CSV records, places them on a
daylight-saving-aware trading calendar, merges loads into an audited bar store,
rolls them up into session-labelled 30-minute bars and computes time-of-day
statistics (window ranges, range breaks, rolling breach rates, session summaries,
gap fills) for many instruments at once.

Layout:
    functions/  Column expressions (calendar fields, windows, parsing rules).
    operators/  DataFrame -> DataFrame operators.
    sources/    Table readers, vendor CSV scans and the Parquet bar store.
    plans/      Composed jobs that read tables from a directory.
    streaming/  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
