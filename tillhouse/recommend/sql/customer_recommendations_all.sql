-- uses: peer_candidates
SELECT * EXCLUDE (category) FROM peer_candidates WHERE rank <= 5
