WITH days AS (
    SELECT CAST(d AS DATE) AS d
    FROM generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY) g(d)
)
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id, d AS full_date,
       CAST(isodow(d) AS INTEGER) AS day_of_week,
       ['Senin', 'Selasa', 'Rabu', 'Kamis', 'Jumat', 'Sabtu', 'Minggu'][isodow(d)] AS day_name,
       CAST(month(d) AS INTEGER) AS month,
       ['Januari', 'Februari', 'Maret', 'April', 'Mei', 'Juni', 'Juli', 'Agustus', 'September',
        'Oktober', 'November', 'Desember'][month(d)] AS month_name,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
       isodow(d) >= 6 AS is_weekend,
       (year(d) * 10000 + month(d) * 100 + day(d)) IN
           (20250101, 20250129, 20250331, 20250401, 20250501, 20250529, 20250601) AS is_holiday
FROM days
