-- Once the whole stream is consumed: the trap interval rates over the whole table.
-- uses: litter_trap_rates
SELECT * FROM litter_trap_rates
