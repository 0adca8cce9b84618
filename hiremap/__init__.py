"""hiremap: find who is hiring from a roster of companies and a store of fetched web pages.

The job follows each company's website to its careers page, on to a job
listing or applicant tracking board, extracts and deduplicates postings,
falls back to a professional-network jobs page, ranks the companies and
writes wide, long and summary reports.  Everything runs as Spark DataFrame
jobs over Parquet tables; see :mod:`hiremap.jobs` for the runnable jobs.
"""

__version__ = "0.1.0"
