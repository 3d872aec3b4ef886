SELECT DISTINCT
    revision_id,
    game_id,
    eventnum,
    is_delete,
    floor((epoch_us(revised_at) - epoch_us(received_at)) / 1000000)::BIGINT AS lag_seconds,
    NOT is_delete AND r.player1_id IS DISTINCT FROM p.player1_id AS player_changed,
    NOT is_delete AND r.pctimestring IS DISTINCT FROM p.pctimestring AS clock_changed,
    NOT is_delete AND r.scoremargin IS DISTINCT FROM p.scoremargin AS margin_changed
FROM play_revisions AS r JOIN plays AS p USING (game_id, eventnum)
WHERE revised_at BETWEEN received_at - INTERVAL 24 HOURS AND received_at + INTERVAL 24 HOURS
