-- uses: replayed_moves
SELECT * FROM replayed_moves WHERE selection = 'all' AND applied
