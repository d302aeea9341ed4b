"""Run the daily job on the delivery table or directory of ZIP files in ``data_dir``.

Tables are written under ``store``, or to a new scratch directory by default. Failed feeds do not
block the others and are reported in a ``JobFailure``.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbside.defaults import AGENCY_ID, FEED_BUCKETS
from kerbside.functions.times import utc_date
from kerbside.plans.restore import RestoreJob
from kerbside.sources.deliveries import read_deliveries
from kerbside.sources.scratch import new_scratch_path
