"""Business constants shared by the jobs.

They are plain defaults; every job that uses one takes it as a parameter.
"""

# Local business time zone of the retailer; marts report dates in it.
LOCAL_ZONE = "Asia/Ho_Chi_Minh"

# Label used when a dimension value is missing ("not determined").
UNKNOWN_LABEL = "Chưa xác định"

# Owners of test records, whose leads and opportunities are left out of marts.
TEST_ACCOUNTS = ("dev.test@corp.example",)

# ERP document types named by tombstones.
SALES_ORDER_DOCTYPE = "Sales Order"
LEAD_DOCTYPE = "Lead"

# Sales channels that never count as sales, and the substring that marks
# livestream channels that are excluded as well.
EXCLUDED_CHANNELS = ("sendo", "harafunnel")
EXCLUDED_CHANNEL_MARK = "bhsc"

# Tag that marks a compensation order created to make up for another one.
COMPENSATION_TAG = "Lên bù cho đơn SO"

# Minimum storefront total for a valid sale (strictly greater) and for a
# receivable (at least), in VND.
MIN_SALE_TOTAL = 120000

# Share of the split-group total that one payment must reach as a deposit.
DEPOSIT_SHARE = 0.3

# Line type of earrings, which sell in pairs.
EARRING_TYPE = "Bông tai"

# Order price bands in millions of VND: upper edges (exclusive) and labels.
ORDER_BAND_EDGES = (30, 50, 80, 120, 200, 300, 500, 800, 1000)
ORDER_BAND_LABELS = (
    "1. <30", "2. 30-50", "3. 50-80", "4. 80-120", "5. 120-200",
    "6. 200-300", "7. 300-500", "8. 500-800", "9. 800-1000", "10. >1000",
)

# Age bands by completed years: inclusive upper edges and labels.
AGE_BAND_EDGES = (20, 25, 30, 40, 50, 60)
AGE_BAND_LABELS = ("<=20", "21-25", "26-30", "31-40", "41-50", "51-60", "61+")

# Chat inbox conversation type, and the placeholder birth year that the chat
# platform writes for unknown birthdays.
INBOX_TYPE = "INBOX"
PLACEHOLDER_BIRTH_YEAR = 1903

# Help-desk working hours in local time (Monday to Friday), as minutes of day.
WORK_PERIODS = ((9 * 60, 12 * 60 + 30), (13 * 60 + 30, 18 * 60))

# Service-level limits in working hours per normalised priority.
SLA_HOURS = {"Critical": 5, "High": 16, "Medium": 40}
