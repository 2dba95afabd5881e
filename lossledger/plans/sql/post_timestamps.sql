-- uses: post_dates
SELECT url, attempt, fetched_at, stamp_text FROM post_dates
