WITH measured AS (
    SELECT entry_id, epoch_us(received_at) - epoch_us(sent_at) AS micros,
           CASE WHEN micros < 60000000 THEN 1 WHEN micros < 3600000000 THEN 60 ELSE 3600 END AS unit,
           (abs(micros) + unit * 5000) // (unit * 10000) AS hundredths
    FROM ledger_entries
)
SELECT entry_id, micros / 1e6 AS duration_seconds,
       printf('%s%d.%02d %s', if(micros < 0 AND hundredths > 0, '-', ''), hundredths // 100, hundredths % 100,
              CASE unit WHEN 1 THEN 'seconds' WHEN 60 THEN 'minutes' ELSE 'hours' END) AS duration_text
FROM measured
