-- The first multiple of 50 seconds at or after a time.
make_timestamp(epoch_us($1) + (50000000 - epoch_us($1) % 50000000) % 50000000)
