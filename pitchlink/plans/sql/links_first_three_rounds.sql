SELECT player, id FROM through3
