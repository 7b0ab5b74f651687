-- Roster rows with team, login and name lower-cased and stripped of Unicode white space.
SELECT trim(lower(team), {ws}) AS team,
       trim(lower(login), {ws}) AS login,
       trim(lower(attendance_name), {ws}) AS name
FROM roster
