-- Typed ticks the stream writes: every accepted record.
SELECT * FROM (@tick_decode@)
