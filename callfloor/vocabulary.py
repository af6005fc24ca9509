"""Constants for the values used in switchboard, time clock and HR exports."""

# Projects: outbound sales and inbound support.
SALES = "TS-BH"
SUPPORT = "CS-VT"

# Call directions and connection statuses.
INBOUND = "IN"
OUTBOUND = "OUT"
ANSWERED = "ANSWERED"
ABANDONED = "ABANDONED"
CONNECTED = "CONNECTED"

# Free-text notes with a fixed meaning: "blank" and "transferred".
BLANK_NOTE = "(trống)"
TRANSFER_NOTE = "Chuyển tiếp"

# Level-2 outcome codes.
SALE = "Thành công"
CALL_BACK = "Đặt lịch gọi"
DO_NOT_CALL = "Chặn liên hệ"
UNDETERMINED = "Chưa xác định"

# The crosswalk status of an agent-to-employee mapping that HR has confirmed.
CONFIRMED = "Khớp"

# The shift catalog's flag value for a shift that ends on the next day.
OVERNIGHT = "Có"

# Agent states, and the NOT_READY reasons that the KPIs track separately.
LOGIN = "LOGIN"
READY = "READY"
NOT_READY = "NOT_READY"
LOGOUT = "LOGOUT"
AGENT_STATES = (LOGIN, READY, NOT_READY, LOGOUT)
MEAL_BREAK = "Nghỉ giữa ca"
PERSONAL_TIME = "Việc riêng"

# Time request types and their approval statuses.
DAY_OFF = "PHEP_NGAY"
FIRST_HALF_OFF = "PHEP_NUA_NGAY_SANG"
SECOND_HALF_OFF = "PHEP_NUA_NGAY_CHIEU"
OVERTIME = "OT"
APPROVED = "Đã duyệt"
PENDING = "Chờ duyệt"
