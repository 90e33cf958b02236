"""Default dates and thresholds for job parameters."""

from datetime import date

from skytally.functions.dates import DateWindow

REPORT_MONTH = 201609
REPORT_WINDOW = DateWindow.of_month(REPORT_MONTH)
PUNCTUALITY_WINDOW = DateWindow(date(2015, 11, 1), date(2016, 9, 1))

# Rows received before this date are historical; the rest form the latest delivery.
DELIVERY_CUTOFF = date(2016, 9, 15)

# Rows received before this date make up the warehouse's initial load.
HISTORY_END = date(2016, 4, 1)

# A rollback reverts the load of tickets received in this window.
BAD_LOAD_WINDOW = DateWindow(date(2016, 9, 1), date(2016, 9, 8))

# Tickets received before this date are bulk-loaded before the rollup is attached.
ROLLUP_START = date(2016, 9, 1)

# Models train on departures before this date and predict the rest.
TRAINING_CUTOFF = date(2016, 9, 1)

# Minimum connection time for a bookable transfer.
MIN_CONNECTION_MINUTES = 40
