"""Month and title used by the predefined reports. The library supports any month or title."""

from rankflow.days import Days

REPORT_TITLE = "Zorvanel Tides"
REPORT_MONTH = Days.between(20211101, 20211130)

IN_REPORT_MONTH_SQL = f"imp_date BETWEEN {REPORT_MONTH.first} AND {REPORT_MONTH.last}"
IN_REPORT_SQL = f"{IN_REPORT_MONTH_SQL} AND cid_title = '{REPORT_TITLE}'"
