SELECT player, id FROM through2
