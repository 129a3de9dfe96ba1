SELECT player, id, club FROM round4
