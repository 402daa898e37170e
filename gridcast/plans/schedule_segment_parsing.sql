-- Segment ends parsed from ISO UTC text; anything else is null.
SELECT record_id, nationalGridBmUnit,
       CASE WHEN regexp_full_match(timeFrom, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)')
            THEN TRY_CAST(timeFrom AS TIMESTAMPTZ) END AS timeFrom,
       CASE WHEN regexp_full_match(timeTo, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)')
            THEN TRY_CAST(timeTo AS TIMESTAMPTZ) END AS timeTo,
       levelFrom, levelTo
FROM physical_notifications
