-- Landed events, the anonymous ones with the account that their cookie uses within half an hour.
WITH landed AS {{landing_web_events}},
loans AS (
    SELECT guest.event_id, first(login.user_id ORDER BY login.event_timestamp, login.event_id) AS borrowed
    FROM landed AS guest
    JOIN landed AS login USING (anonymous_id)
    WHERE guest.user_id IS NULL AND login.user_id IS NOT NULL
      AND (login.event_timestamp, login.event_id) > (guest.event_timestamp, guest.event_id)
      AND login.event_timestamp <= guest.event_timestamp + to_minutes($gap_minutes)
    GROUP BY ALL
)
SELECT * REPLACE (ifnull(user_id, borrowed) AS user_id) FROM landed LEFT JOIN loans USING (event_id)
