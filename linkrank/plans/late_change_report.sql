SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS late,
       max(epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS max_delay_seconds
FROM (SELECT DISTINCT change_id, changed_at, received_at FROM link_changes)
GROUP BY 1
