SELECT player, id, club FROM round3
