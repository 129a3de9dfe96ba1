SELECT player, id FROM round1
