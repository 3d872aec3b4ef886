SELECT game_id, eventnum, period FROM plays WHERE period >= 4
