"""Small hand-made exports with the defects the cleaning rules exist for.

All ids, names and values are made up for the tests.  Spaces inside fields
are deliberate.
"""

USERS = [
    ("A1", "ash", "Peru", "creator", "999", "2030-01-02"),
    ("A2", "birch", "Kenya", "brand", "1000 ", "2030/02/03"),
    ("A2", "birch", "KENYA", "brand", "1000 ", "2030/02/03"),
    ("A3", "cedar", "Japan", " media ", "9999", "04/05/2030"),
    ("A4", "dune", "Chile", "personal", "10000", None),
    ("A5", "elm", "Ghana", "BRAND", "N/A", "2030-06-07"),
    ("A6", None, "Nepal", "creator", None, "31/02/2030"),
]

POSTS = [
    ("B1", "A1", "Music", "video", 10, "2031-01-01 09:00:00", "North", "copied"),
    ("B1", "A1", "Music", "video", 10, "2031-01-01 09:00:00", "North", "copied"),
    ("B2", "A2", " music ", "image", None, "02/01/2031 10:30", "north", "padded"),
    ("B3", "A3", "Food", "text", 30, "2031-01-03 09:00:00", None, "no region"),
    ("B4", "A4", "FOOD", "poll", 40, "2031-01-04 09:00:00", "South", "upper case"),
    ("B5", "A5", "Food", "video", 50, "2031-01-05 09:00:00", "South", "unknown tier"),
    ("B6", "A6", "Music", "text", 60, "2031-01-06 09:00:00", "South", "nameless author"),
    ("B7", "A9", "Games", "video", 70, "2031-01-07 09:00:00", "North", "no profile"),
    ("B8", None, "Music", "text", 80, "2031-01-08 09:00:00", "North", "no author"),
    ("B9", "A1", "   ", "text", 5, "2031-01-09 09:00:00", "North", "blank category"),
]

ENGAGEMENT = [
    ("E1", "B1", "like", "1", "A2", "2031-01-01 10:00:00"),
    ("E1", "B1", "like", "1", "A2", "2031-01-01 10:00:00"),
    ("E2", "B2", " Comment ", "2", "A1", "2031-01-02 11:00:00"),
    ("E3", "B3", "share", "x", "A1", "2031-01-03 10:00:00"),
    ("E4", "B3", None, "1", "A2", "2031-01-03 10:05:00"),
    ("E4", "B3", "SHARE", "1", "A2", "2031-01-03 10:05:00"),
    ("E5", "B4", "save", "1", "A1", "2031-01-04 10:00:00"),
    ("E6", "B5", "LIKE", " 1", "A5", "2031-01-05 10:00:00"),
    ("E7", "B6", "comment", "", "A1", "2031-01-06 10:00:00"),
    ("E8", "B7", "share", "N/A", "A1", "2031-01-07 10:00:00"),
    ("E9", "B99", "like", "1", "A1", "2031-01-08 10:00:00"),
    ("E10", "B9", "like", "1", "A3", "yesterday"),
    ("E11", None, "like", "1", "A1", "2031-01-08 10:00:00"),
    ("E12", "B2", "LIKE", "1", "A3", "2031-01-02 12:00:00"),
    ("E12", "B2", "COMMENT", "1", "A3", "2031-01-02 12:00:00"),
]

USERS_DDL = ("user_id string, username string, country string, account_type string, "
             "followers_count string, join_date string")
POSTS_DDL = ("post_id string, user_id string, category string, post_type string, content_length int, "
             "created_at string, region string, title string")
ENGAGEMENT_DDL = ("engagement_id string, post_id string, engagement_type string, "
                  "engagement_value string, user_id string, timestamp string")


def frames(spark):
    return (spark.createDataFrame(POSTS, POSTS_DDL), spark.createDataFrame(ENGAGEMENT, ENGAGEMENT_DDL),
            spark.createDataFrame(USERS, USERS_DDL))
