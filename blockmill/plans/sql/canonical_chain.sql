WITH RECURSIVE {{fork_choice}}
SELECT hash, number, best_tip.hash AS tip_hash, best_tip.number - number AS confirmations, canonical
FROM choice
